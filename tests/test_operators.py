"""Compare the distributed operators with plain Python references on skewed, multi-partition data."""

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from duebook.frames import create_df_from_tuples
from duebook.operators.chains import summarize_chains, walk_chains
from duebook.operators.components import connected_components
from duebook.operators.joins import lookup_join
from duebook.operators.markov import compute_hitting_probabilities
from duebook.operators.quantiles import exact_percentiles
from tests.builders import session_settings
from tests.comparison import assert_same_table, to_sorted_tuples


@pytest.mark.parametrize("bits", [8, 41, 63])
def test_percentiles_are_exact(spark, bits):
    rng = Random(2)
    groups = {
        "wide": [rng.randrange(-(2**bits), 2**bits) for _ in range(300)],
        "dense": [2 ** (bits - 1) + rng.randrange(-25, 25) for _ in range(300)],
        "equal": [-7] * 40,
        "single": [3],
        None: [1, 2],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("no values", None)]
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        create_df_from_tuples(spark, rows, "name string, x bigint"),
        ["name"],
        "x",
        percents,
    )
    assert {name: percentiles for name, *percentiles in result_df.collect()} == {
        name: [
            sorted(values)[math.ceil(len(values) * percent / 100) - 1]
            for percent in percents.values()
        ]
        for name, values in groups.items()
    }


def test_connected_components_of_long_path_star_and_cycle(spark):
    path_nodes = Random(3).sample(range(1000), 150)
    star_edges = [(-1, -leaf) for leaf in range(2, 100)]
    edges = [
        *pairwise(path_nodes),
        *star_edges,
        *pairwise([2000, 2001, 2002, 2000]),
        (3000, 3000),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_df_from_tuples(spark, edges * 2, "a bigint, b bigint")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(-99, 0)),
        set(path_nodes),
        {2000, 2001, 2002},
    ]


def test_chain_traversal_follows_links_regardless_of_sequence(spark):
    rng = Random(4)
    links = []
    starts = []
    expected_pages = []
    expected_outcomes = []
    for chain_id, final_link in enumerate([None, "0", "17", "39", "gone", None]):
        urls = [str(i) for i in range(40)]
        next_urls = dict(zip(urls, [*urls[1:], final_link])) | {"5": "9"}
        sequences = (
            rng.sample(range(10**6), 40) if chain_id % 2 else range(65_520, 65_560)
        )
        sizes = {url: rng.randrange(4) for url in urls}
        links += [
            (chain_id, url, next_urls[url], sizes[url], sequence)
            for url, sequence in zip(urls, sequences)
        ]

        url, visited = "2", []
        starts.append((chain_id, url))
        while url in next_urls and url not in visited:
            expected_pages.append(
                (chain_id, url, len(visited) + 1, sum(map(sizes.get, visited)))
            )
            visited.append(url)
            url = next_urls[url]
        outcome = "complete" if url is None else "loop" if url in visited else "broken"
        expected_outcomes.append(
            (chain_id, outcome, url, len(visited), sum(map(sizes.get, visited)))
        )

    links = create_df_from_tuples(
        spark, links, "chain int, url string, next string, size int, sequence bigint"
    )
    starts = create_df_from_tuples(
        spark, [*starts, (9, "unanswered")], "chain int, url string"
    )
    reachable_df = walk_chains(links, starts, ["chain"])
    assert to_sorted_tuples(
        reachable_df.select("chain", "url", "page_no", "records_before")
    ) == sorted(expected_pages)
    assert to_sorted_tuples(
        summarize_chains(reachable_df, links, starts, ["chain"])
    ) == [*expected_outcomes, (9, "broken", "unanswered", 0, 0)]


def test_join_fallback_for_large_markov_chains_gives_same_probabilities(spark):
    transitions = [
        (1, "a", "a", 2),
        (1, "a", "b", 1),
        (1, "a", "dead end", 1),
        (1, "b", "goal", 1),
        (2, "a", "goal", 5),
    ]
    transitions = create_df_from_tuples(
        spark, transitions, "chain int, source string, target string, steps bigint"
    )
    horizons = {"after_1": 1, "after_3": 3}
    baseline_df = compute_hitting_probabilities(transitions, "chain", "goal", horizons)
    assert to_sorted_tuples(baseline_df) == [
        (1, "a", 4, 0.0, 0.375),
        (1, "b", 1, 1.0, 1.0),
        (2, "a", 5, 1.0, 1.0),
    ]
    assert_same_table(
        compute_hitting_probabilities(
            transitions, "chain", "goal", horizons, moves_per_row=2
        ),
        baseline_df,
    )


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    skewed_df = spark.range(20_000, numPartitions=4).withColumn(
        "key", when(col("id") < 100, col("id"))
    )
    with session_settings(spark, skew_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").agg(F.max("id").alias("last")), ["key"]
        )
        result_df = joined_df.groupBy("key").agg(count_if(col("id") < col("last")))
        assert dict(result_df.collect())[None] == 19_899
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
