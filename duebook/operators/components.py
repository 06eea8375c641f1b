"""Connected components by random contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from duebook.operators.joins import lookup_join
from duebook.storage.scratch import materialize, materialize_with_count

_ORDERED_PASSES = 3

# At or below this edge count, a pass runs in a single partition, which avoids all five of its shuffles.
_SINGLE_PARTITION_MAX_EDGES = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components of the undirected edges `(a, b)`, returning `(node, component)` rows.

    The label is one of the component's nodes. Nodes with no edge to another node are omitted.

    In each pass, every node merges into the neighbour with the lowest hash, itself included. Rehashing on
    each pass shrinks the graph by a constant factor, so even a single long path takes a logarithmic
    number of passes. High-degree nodes add no extra cost, since their neighbours are reduced map-side.
    The first passes rank by node id instead, which contracts a star centred on its smallest node in one pass.
    """
    remaining, edge_count = materialize_with_count(_normalize_edges(edges))
    mappings = []
    for seed in count():
        if edge_count == 0:
            break
        remaining = _coalesce_if_small(remaining, edge_count)
        mapping = _coalesce_if_small(
            materialize(_find_min_neighbours(remaining, seed)), edge_count
        )
        mappings.append(mapping)
        remaining, edge_count = materialize_with_count(
            _normalize_edges(
                _relabel_endpoint(
                    _relabel_endpoint(remaining, "a", mapping), "b", mapping
                )
            )
        )

    # Resolve labels in reverse pass order so that each mapping is joined only once, smallest first.
    labels = remaining.select(
        col("a").alias("node"), col("b").alias("component")
    ).limit(0)
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.withColumnRenamed("node", "target"), ["target"], "left"
        )
        labels = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return labels


def _coalesce_if_small(df: DataFrame, edge_count: int) -> DataFrame:
    return df.coalesce(1) if edge_count <= _SINGLE_PARTITION_MAX_EDGES else df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    pairs = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return pairs.distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (
        col(name) if seed < _ORDERED_PASSES else xxhash64(lit(seed), name)
        for name in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("target"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("target", "rank").alias("target"))


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    return (
        lookup_join(edges, mapping.withColumnRenamed("node", endpoint), [endpoint])
        .drop(endpoint)
        .withColumnRenamed("target", endpoint)
    )
