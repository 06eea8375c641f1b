"""Exact percentiles of integers for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    isnotnull,
    lit,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from duebook.functions.numbers import floor_divide
from duebook.operators.joins import lookup_join

# Limits a window partition to about 2^20 rows: one group's buckets within one parent bucket.
_BITS_PER_PASS = 20


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return each named percentile, the value at rank ceil(n * percent / 100), per group with non-null values.

    Spark's built-in exact percentile collects a group's values in a single task. This uses radix selection
    instead: it buckets values by their leading bits, finds the bucket that contains each target rank,
    and searches only that bucket in the next pass. Counts are aggregated map-side. There is one pass over
    `df` for every 20 bits that the values span, so `df` should be cheap to rescan.
    """
    values = df.filter(isnotnull(column)).select(*keys, column)
    min_value, max_value = values.agg(F.min(column), F.max(column)).first()
    range_bits = 1 if min_value == max_value else (max_value - min_value).bit_length()
    first_shift, *remaining_shifts = reversed(range(0, range_bits, _BITS_PER_PASS))

    def count_by_bucket(
        candidates: DataFrame, by: Sequence[str], shift: int
    ) -> DataFrame:
        return candidates.groupBy(*by, shiftright(column, shift).alias("_range")).agg(
            count("*").alias("_size")
        )

    buckets = count_by_bucket(values, keys, first_shift).withColumn(
        "_total", F.sum("_size").over(Window.partitionBy(*keys))
    )
    target_ranks = [
        struct(
            lit(name).alias("name"),
            floor_divide(col("_total") * percent + 99, 100).alias("position"),
        )
        for name, percent in percents.items()
    ]
    target_buckets = _select_target_ranges(
        buckets.withColumn("_wanted", array(*target_ranks)), keys
    )

    parent_keys = [*keys, "_wider"]
    for shift in remaining_shifts:
        parents = target_buckets.select(*keys, col("_range").alias("_wider"), "_wanted")
        matched = lookup_join(
            values.withColumn("_wider", shiftright(column, shift + _BITS_PER_PASS)),
            parents,
            parent_keys,
        )
        target_buckets = _select_target_ranges(
            count_by_bucket(matched, [*parent_keys, "_wanted"], shift), parent_keys
        )

    # In the last pass, each bucket covers a single value.
    results = [
        F.max(when(array_contains("_wanted.name", name), col("_range"))).alias(name)
        for name in percents
    ]
    return target_buckets.groupBy(*keys).agg(*results)


def _select_target_ranges(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the buckets that contain one of their group's target ranks, and make those ranks bucket-relative."""
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_range"))
    offset = col("_through") - col("_size")
    targets = F.filter(
        "_wanted",
        lambda target: target["position"].between(offset + 1, col("_through")),
    )
    rebased = transform(
        targets,
        lambda target: target.withField("position", target["position"] - offset),
    )
    return (
        buckets.withColumn("_through", cumulative_count)
        .withColumn("_wanted", rebased)
        .filter(size("_wanted") > 0)
    )
