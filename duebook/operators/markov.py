"""Compute finite-horizon hitting probabilities for many independent Markov chains at once."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform_values,
    try_element_at,
    when,
)

from duebook.operators.joins import lookup_join
from duebook.storage.scratch import materialize, materialize_with_count


def compute_hitting_probabilities(
    transitions: DataFrame,
    chain_key: str,
    goal: str,
    horizons: Mapping[str, int],
    moves_per_row: int = 2_000,
) -> DataFrame:
    """Return `step_count` and the probability of reaching `goal` within each horizon, per chain and `source`.

    `transitions` has the observed count (`steps`) from each `source` to each `target`. A state with no outgoing
    transitions never reaches the goal. Chains with up to `moves_per_row` transitions are packed into one row
    and iterated without a shuffle; larger chains use iterative joins, with the same result.
    """
    totals = transitions.groupBy(chain_key, "source").agg(
        F.sum("steps").alias("step_count")
    )
    sizes = transitions.groupBy(chain_key).agg(
        (count("*") > moves_per_row).alias("is_large")
    )
    transition_probs = lookup_join(
        lookup_join(transitions, totals, [chain_key, "source"]), sizes, [chain_key]
    )
    transition_probs = transition_probs.withColumn(
        "share", col("steps") / col("step_count")
    )
    transition_probs, large_chain_rows = materialize_with_count(
        transition_probs, col("is_large")
    )

    result = _iterate_in_rows(
        transition_probs.filter(~col("is_large")), chain_key, goal, horizons
    )
    if large_chain_rows:
        result = result.unionByName(
            _iterate_by_joins(
                transition_probs.filter(col("is_large")), chain_key, goal, horizons
            )
        )
    return result


def _target_probability(target: Column, goal: str, prob: Column) -> Column:
    return when(target == goal, 1.0).otherwise(coalesce(prob, lit(0.0)))


def _iterate_in_rows(
    transition_probs: DataFrame, chain_key: str, goal: str, horizons: Mapping[str, int]
) -> DataFrame:
    states = transition_probs.repartition(chain_key).groupBy(
        chain_key, "source", "step_count"
    )
    states = states.agg(
        sort_array(collect_list(struct("target", "share"))).alias("exits")
    )
    packed = states.groupBy(chain_key).agg(
        collect_list(struct("source", "step_count")).alias("states"),
        map_from_entries(collect_list(struct("source", "exits"))).alias("exits"),
    )

    def step(probs: Column, _: Column) -> Column:
        def add_transition(acc: Column, edge: Column) -> Column:
            return acc + edge["share"] * _target_probability(
                edge["target"], goal, try_element_at(probs, edge["target"])
            )

        return transform_values(
            "exits", lambda _, out_edges: aggregate(out_edges, lit(0.0), add_transition)
        )

    initial = create_map().cast("map<string, double>")
    prob_maps = {
        name: aggregate(array_repeat(lit(0), steps), initial, step)
        for name, steps in horizons.items()
    }
    unpacked = packed.withColumns(prob_maps).select(
        chain_key, *horizons, inline("states")
    )
    prob_columns = [try_element_at(name, "source").alias(name) for name in horizons]
    return unpacked.select(chain_key, "source", "step_count", *prob_columns)


def _iterate_by_joins(
    transition_probs: DataFrame, chain_key: str, goal: str, horizons: Mapping[str, int]
) -> DataFrame:
    state_keys = [chain_key, "source", "step_count"]
    result = transition_probs.select(*state_keys).distinct()
    probs = result.withColumn("chance", lit(0.0))
    for step in range(1, max(horizons.values()) + 1):
        target_probs = probs.select(chain_key, col("source").alias("target"), "chance")
        joined = lookup_join(
            transition_probs, target_probs, [chain_key, "target"], "left"
        )
        prob = F.sum(
            col("share") * _target_probability(col("target"), goal, col("chance"))
        ).alias("chance")
        probs = materialize(joined.groupBy(*state_keys).agg(prob))
        for name, steps in horizons.items():
            if steps == step:
                result = result.join(
                    probs.withColumnRenamed("chance", name), state_keys
                )
    return result
