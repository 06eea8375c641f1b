"""Near-duplicate detection using a chosen-path set similarity join.

The method follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).

1. Documents with identical shingle sets are deduplicated to one representative.
2. In each of several independent trees, every node selects two MinHash functions and routes each
   document to one child per function, keyed by its hash value. Similar documents tend to share a path.
3. Small nodes get an all-pairs comparison: sketches select candidates, which are verified on the full
   sets. Each node emits a spanning forest rather than all matching pairs.
4. Large nodes are split further, unless their documents are so similar that the children would hold more
   pairs than the parent. These dense nodes are compared in blocks, which merges most of their documents
   into one component. The remaining documents are then compared with all others, one pair of blocks
   (a tile) at a time.

No node is dropped or truncated, and no task holds more than two leaves' worth of documents.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from duebook.llm import minwise
from duebook.llm.arrays import (
    to_binary_array,
    from_binary_array,
    group_indices_by_label,
)
from duebook.llm.batches import Batches, Columns, map_batches, map_texts, select_texts
from duebook.llm.selection import filter_by_ids, exclude_by_ids
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

_BRANCHING_FACTOR = 2
_MAX_DEPTH = 64

# A document adds 1 to its node's weight, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 1024

_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, minima array<int>, sketch binary"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if the Jaccard similarity of their shingle sets reaches `percent`.

    A pair exactly at the threshold is found with probability `recall`; recall is higher for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    recall: float = 0.99999
    leaf_size: int = 1024

    def __post_init__(self) -> None:
        if not 100 / _BRANCHING_FACTOR < self.percent <= 100:
            raise ValueError(
                "The threshold must be above 50 percent, or the paths of a similar pair die out"
            )

    @property
    def miss_chance(self) -> float:
        """The false negative rate allowed for each of the two stages, trees and sketches."""
        return (1 - self.recall) / 2

    @property
    def trees(self) -> int:
        """The number of trees needed to reach the target recall.

        With two branches, the probability q that a tree of any depth separates a pair with similarity s
        solves q = (1 - s + s * q) ** 2.
        """
        miss_rate = ((100 - self.percent) / self.percent) ** 2
        return (
            math.ceil(math.log(self.miss_chance) / math.log(miss_rate))
            if miss_rate
            else 1
        )


def find_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest connected id) and `kept` for each input row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle counts
    as one shingle. Rows with no words or a null id match nothing and are kept. Rows that share an id form a
    single graph node with the edges of all their texts.
    """
    return materialize_result(
        docs_df.sparkSession,
        partial(_assign_components, select_texts(docs_df), similarity),
    )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full rows with the smallest `doc_id` in each component."""
    return exclude_by_ids(
        docs_df, find_near_duplicates(docs_df, similarity).filter(~col("kept"))
    )


def _assign_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    signatures_df = materialize(
        map_texts(
            texts,
            partial(_compute_signatures, similarity.shingle_words),
            _SIGNATURE_SCHEMA,
        )
    )
    valid_df = signatures_df.filter((col("n_shingles") > 0) & isnotnull("doc_id"))
    canonical_df = valid_df.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    weight = (
        least(
            floor(col("n_shingles") / _SHINGLES_PER_WEIGHT),
            lit(similarity.leaf_size // 8),
        )
        + 1
    )
    weighted_df = materialize(
        lookup_join(valid_df, canonical_df, ["digest"])
        .withColumn("weight", weight)
        .drop("digest")
    )
    is_canonical = col("doc_id") == col("first_id")
    join = _SimilarityJoin(texts, weighted_df.filter(is_canonical), similarity)

    leaves_df, dense_df = join.grow_trees()
    cells_df = leaves_df if dense_df is None else leaves_df.union(join.blocks(dense_df))
    exact_edges_df = weighted_df.filter(~is_canonical).select(
        col("first_id").alias("a"), col("doc_id").alias("b")
    )
    labels_df = materialize(
        connected_components(
            exact_edges_df.union(
                join.links(cells_df.withColumn("component", col("doc_id")))
            )
        )
    )
    if dense_df is not None:
        labels_df = materialize(
            _merge_components(
                labels_df,
                join.links(join.tiles(_join_component_labels(dense_df, labels_df))),
            )
        )

    min_ids_df = labels_df.groupBy("component").agg(F.min("node").alias("component_id"))
    min_ids_df = lookup_join(labels_df, min_ids_df, ["component"]).select(
        col("node").alias("doc_id"), "component_id"
    )
    component_id = coalesce("component_id", "doc_id")
    labeled_df = signatures_df.join(min_ids_df, "doc_id", "left")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return labeled_df.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    """The stages of the similarity join. `sets` holds a signature and `weight` for one document per distinct set."""

    texts: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig

    def grow_trees(self) -> tuple[DataFrame, DataFrame | None]:
        """Build the trees and return the leaf members (`cell`, `doc_id`) and the dense node members, if any."""
        # Roots use distinct hash functions until those run out, which keeps the trees independent.
        roots = range(self.similarity.trees * _BRANCHING_FACTOR)
        members_df = _expand_child_nodes(
            self.sets, [(lit(root), lit(root % minwise.NUM_HASHES)) for root in roots]
        )
        is_large = col("node_weight") > self.similarity.leaf_size
        leaf_dfs, dense_dfs = [], []
        for depth in count(1):
            nodes_df = members_df.groupBy("path").agg(
                F.count("*").alias("size"), F.sum("weight").alias("node_weight")
            )
            collisions_df = lookup_join(
                members_df, nodes_df.filter(col("size") > 1).drop("size"), ["path"]
            )
            members_df, large_row_count = materialize_with_count(
                collisions_df, is_large
            )
            leaf_dfs.append(
                members_df.filter(~is_large).select(col("path").alias("cell"), "doc_id")
            )
            if not large_row_count:
                break
            large_df = members_df.filter(is_large)
            is_dense = (col("likeness") >= 1 / _BRANCHING_FACTOR) | lit(
                depth == _MAX_DEPTH
            )
            scores_df, dense_count = materialize_with_count(
                _estimate_mean_similarity(self._with(large_df, "sketch")), is_dense
            )
            if dense_count:
                dense_dfs.append(
                    lookup_join(
                        large_df, scores_df.filter(is_dense), ["path"], "left_semi"
                    )
                )
            parents_df = self._with(
                lookup_join(
                    large_df, scores_df.filter(~is_dense), ["path"], "left_semi"
                ),
                "minima",
            )
            branch_keys = [
                xxhash64("path", lit(branch)) for branch in range(_BRANCHING_FACTOR)
            ]
            members_df = _expand_child_nodes(
                parents_df,
                [(key, pmod(key, lit(minwise.NUM_HASHES))) for key in branch_keys],
            )
        return reduce(DataFrame.union, leaf_dfs), (
            reduce(DataFrame.union, dense_dfs) if dense_dfs else None
        )

    def blocks(self, dense_df: DataFrame) -> DataFrame:
        """Hash-partition dense nodes into leaf-sized cells. Each tree splits differently, which connects the cells."""
        block = _block_id(ceil(col("node_weight") / self.similarity.leaf_size))
        return dense_df.select(xxhash64("path", block).alias("cell"), "doc_id")

    def tiles(self, dense_df: DataFrame) -> DataFrame:
        """Build cells pairing each member outside its node's core (highest-weight `component`) with all the others."""
        components_df = dense_df.groupBy("path", "component").agg(
            F.sum("weight").alias("weight")
        )
        cores_df = components_df.groupBy("path").agg(
            F.max(struct("weight", "component")).alias("core"), F.sum("weight")
        )
        cores_df = cores_df.select(
            "path",
            col("core.component").alias("core"),
            ceil(col("core.weight") / self.similarity.leaf_size).alias("inner"),
            ceil(
                (col("sum(weight)") - col("core.weight")) / self.similarity.leaf_size
            ).alias("outer"),
        )
        # Outer (non-core) blocks are numbered first and pair with every block. Inner blocks pair only with outer ones.
        in_core = col("component") == col("core")
        num_inner = col("inner")
        num_outer = col("outer")
        members_df = lookup_join(
            dense_df, cores_df.filter(num_outer > 0), ["path"]
        ).select(
            "path",
            "doc_id",
            "component",
            when(in_core, num_outer + _block_id(num_inner))
            .otherwise(_block_id(num_outer))
            .alias("own"),
            explode(
                sequence(
                    lit(0),
                    when(in_core, num_outer).otherwise(num_outer + num_inner) - 1,
                )
            ).alias("other"),
        )
        cell = xxhash64("path", least("own", "other"), greatest("own", "other"))
        return members_df.select(cell.alias("cell"), "doc_id", "component")

    def links(self, cells_df: DataFrame) -> DataFrame:
        """Return spanning edges (`a`, `b`) for each cell's matches, skipping pairs already in the same `component`."""
        min_matches = minwise.min_matching_hashes(
            self.similarity.percent / 100, self.similarity.miss_chance
        )
        members = collect_list(struct("doc_id", "component", "sketch"))
        sketches_df = self._with(cells_df, "sketch").groupBy("cell").agg(members)
        groups_df = map_batches(
            sketches_df, partial(_find_candidate_groups, min_matches), "ids array<long>"
        ).distinct()
        candidates_df = materialize(
            groups_df.select(
                xxhash64("ids").alias("group"), explode("ids").alias("doc_id")
            )
        )

        texts = candidates_df.join(filter_by_ids(self.texts, candidates_df), "doc_id")
        texts = texts.repartition("group").sortWithinPartitions("group")
        return map_batches(
            texts, partial(_verify_candidates, self.similarity), "a long, b long"
        )

    def _with(self, members_df: DataFrame, signature_col: str) -> DataFrame:
        return members_df.join(self.sets.select("doc_id", signature_col), "doc_id")


def _compute_signatures(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    shingle_sets = minwise.build_shingle_sets(batch["text"], shingle_words)
    signatures = minwise.compute_minhash_signatures(shingle_sets)
    sketches = minwise.build_sketches(signatures)
    row_bounds = np.arange(len(shingle_sets) + 1)
    return (
        batch["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ],
        pa.ListArray.from_arrays(
            row_bounds * minwise.NUM_HASHES, signatures.view(np.int32).ravel()
        ),
        to_binary_array(sketches.ravel(), row_bounds * sketches.shape[1]),
    )


def _expand_child_nodes(
    members_df: DataFrame, branches: list[tuple[Column, Column]]
) -> DataFrame:
    """Explode each member into one child node per branch. A branch is a (key, MinHash index) pair."""
    paths = [
        xxhash64(key, get("minima", hash_index.cast("int")))
        for key, hash_index in branches
    ]
    return members_df.select(explode(array(*paths)).alias("path"), "doc_id", "weight")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("path", "doc_id"), num_blocks)


def _estimate_mean_similarity(members_df: DataFrame) -> DataFrame:
    """Estimate each node's mean pairwise similarity from the bias (ones minus zeros) of its sketch bits."""

    def count_bits(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            paths = batch["path"].dictionary_encode()
            sketches = from_binary_array(batch["sketch"], np.uint8)[0].reshape(
                len(batch), -1
            )
            bits = np.unpackbits(sketches, axis=1, count=minwise.NUM_HASHES)
            node_rows = [
                rows for _, rows in group_indices_by_label(paths.indices.to_numpy())
            ]
            biases = [
                2 * bits[rows].sum(axis=0, dtype=float) - len(rows)
                for rows in node_rows
            ]
            yield paths.dictionary, list(map(len, node_rows)), biases

    biases_df = map_batches(
        members_df.select("path", "sketch"),
        count_bits,
        "path long, size double, leans array<double>",
    )
    totals = expr(
        f"array({', '.join(f'sum(leans[{bit}])' for bit in range(minwise.NUM_HASHES))})"
    )
    mean_square = (
        aggregate("leans", lit(0.0), lambda acc, x: acc + x**2) / minwise.NUM_HASHES
    )
    size = col("size")
    nodes_df = biases_df.groupBy("path").agg(
        F.sum("size").alias("size"), totals.alias("leans")
    )
    return nodes_df.select(
        "path", ((mean_square - size) / (size * size - size)).alias("likeness")
    )


def _find_candidate_groups(least_agreement: int, batches: Batches) -> Iterator[Columns]:
    """Yield the document ids of each group connected by matching sketches within a cell."""
    for batch in batches:
        cells = batch.column(1)
        ids, components, sketches = cells.flatten().flatten()
        ids, components = ids.to_numpy(), components.to_numpy()
        sketches = from_binary_array(sketches, np.uint8)[0].reshape(len(ids), -1)
        bounds = (cells.offsets.to_numpy() - cells.offsets[0].as_py()).tolist()
        groups = []
        for cell in map(slice, bounds, bounds[1:]):
            is_cross_component = components[cell, None] != components[cell]
            is_candidate = (
                minwise.compare_sketches(sketches[cell], least_agreement)
                & is_cross_component
            )
            groups += [
                sorted(set(ids[cell][group].tolist()))
                for group in minwise.find_connected_components(is_candidate)
            ]
        yield (groups,)


def _verify_candidates(
    similarity: SimilarityConfig, batches: Batches
) -> Iterator[Columns]:
    """Verify each group by exact Jaccard similarity and link each document to the smallest id in its component."""
    for groups in _iter_complete_groups(batches):
        edges = [np.zeros((2, 0), np.int64)]
        for group in groups:
            shingle_sets = minwise.build_shingle_sets(
                group["text"].combine_chunks(), similarity.shingle_words
            )
            for members in minwise.find_connected_components(
                minwise.meets_jaccard_threshold(shingle_sets, similarity.percent)
            ):
                ids = np.sort(group["doc_id"].to_numpy()[members])
                edges.append(np.stack(np.broadcast_arrays(ids[0], ids[1:])))
        yield np.concatenate(edges, axis=1)


def _iter_complete_groups(batches: Batches) -> Iterator[list[pa.Table]]:
    """Split batches sorted by `group` into groups, buffering the last group until it is complete."""
    groups = []
    for batch in batches:
        table = pa.concat_tables([*groups[-1:], pa.Table.from_batches([batch])])
        starts = [0, *(np.flatnonzero(np.diff(table["group"].to_numpy())) + 1)]
        groups = [
            table[start:stop] for start, stop in zip(starts, [*starts[1:], len(table)])
        ]
        yield groups[:-1]
    yield groups[-1:]


def _join_component_labels(
    df: DataFrame, labels_df: DataFrame, join_key: str = "doc_id"
) -> DataFrame:
    """Add the `component` label for the ids in `join_key`. An id without a label is its own component."""
    joined_df = lookup_join(
        df, labels_df.withColumnRenamed("node", join_key), [join_key], "left"
    )
    return joined_df.withColumn("component", coalesce("component", join_key))


def _merge_components(labels_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update the labels with new edges, running connected components only on the contracted component graph."""
    for endpoint in "ab":
        edges_df = (
            _join_component_labels(edges_df, labels_df, endpoint)
            .drop(endpoint)
            .withColumnRenamed("component", endpoint)
        )
    merges_df = materialize(connected_components(edges_df))
    updated_df = _join_component_labels(
        labels_df.withColumnRenamed("component", "old"), merges_df, "old"
    ).select("node", "component")
    return updated_df.union(merges_df.join(labels_df, "node", "left_anti"))
