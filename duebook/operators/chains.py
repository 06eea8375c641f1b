"""Walk chains of linked pages without walking them one page at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from duebook.operators.joins import lookup_join
from duebook.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

COMPLETE = "complete"

# Runs are sought within blocks of 2^16 sequence numbers, which bounds what one window holds.
_BLOCK_BITS = 16


def walk_chains(links: DataFrame, starts: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Find the pages that are reached by following `next` from the start of each chain.

    `links` has one row per chain and `url`, with `next` (null at the end), `size` (its records) and
    `sequence`, a number that tends to rise along the chain. `starts` has each chain's first
    `url`. The result is the reached links, each once even in a loop, with `page_no` counted from 1 and
    `records_before`, the summed size of the pages before it.

    Pages that already lie in sequence are first merged into runs, which leaves a tiny graph in
    practice. Pointer doubling then walks the runs in a logarithmic number of passes, so the result is
    right for any order of `sequence` and no chain ever has to fit into one task.
    """
    pages = materialize(_with_runs(links, starts, chain))
    runs = pages.groupBy(*chain, "run").agg(
        max_by("next", "within_run.pages").alias("jump"),
        struct(count("*").alias("pages"), F.sum("size").alias("records")).alias("span"),
        when(bool_or("is_start"), _distance_struct(lit(0), lit(0))).alias("distance"),
    )
    reached = _find_reachable_runs(runs, chain).select(*chain, "run", "distance")
    return lookup_join(pages, reached, [*chain, "run"]).select(
        *links.columns,
        (col("distance.pages") + col("within_run.pages") + 1).alias("page_no"),
        (col("distance.records") + col("within_run.records")).alias("records_before"),
    )


def summarize_chains(
    reached: DataFrame, links: DataFrame, starts: DataFrame, chain: Sequence[str]
) -> DataFrame:
    """How each walk ended (`complete`, `broken` or `loop`), at which `stop_url`, and how much it read."""
    ends = reached.groupBy(*chain).agg(
        max_by("next", "page_no").alias("last_next"),
        count("*").alias("pages"),
        F.sum("size").alias("records"),
    )
    stops = starts.join(ends, list(chain), "left").select(
        *chain,
        when(isnull("pages"), col("url")).otherwise(col("last_next")).alias("stop_url"),
        coalesce("pages", lit(0)).alias("page_count"),
        coalesce("records", lit(0)).alias("record_count"),
    )
    answering = links.select(
        *chain, col("url").alias("stop_url"), lit(True).alias("answers")
    )
    outcome = (
        when(isnull("stop_url"), COMPLETE)
        .when(col("answers"), "loop")
        .otherwise("broken")
    )
    return stops.join(answering, [*chain, "stop_url"], "left").select(
        *chain, outcome.alias("outcome"), "stop_url", "page_count", "record_count"
    )


def _distance_struct(pages: Column, records: Column) -> Column:
    return struct(
        pages.cast("long").alias("pages"), records.cast("long").alias("records")
    )


def _add_distances(first: str, second: str) -> Column:
    return _distance_struct(
        *[
            col(f"{first}.{part}") + col(f"{second}.{part}")
            for part in ("pages", "records")
        ]
    )


def _with_runs(links: DataFrame, starts: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Name each page's run after its first url. A run can be entered at that url only."""
    in_block = Window.partitionBy(*chain, shiftright("sequence", _BLOCK_BITS)).orderBy(
        "sequence", "url"
    )
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    leaps = links.withColumn("following", lead("url").over(in_block))
    leaps = leaps.filter(isnotnull("next") & ~col("next").eqNullSafe(col("following")))
    entries = (
        leaps.select(*chain, col("next").alias("url"), lit(False).alias("is_start"))
        .unionByName(starts.select(*chain, "url", lit(True).alias("is_start")))
        .groupBy(*chain, "url")
        .agg(bool_or("is_start").alias("is_start"))
    )

    pages = links.join(entries, [*chain, "url"], "left").withColumns(
        {
            "opens_run": isnotnull("is_start")
            | ~lag("next").over(in_block).eqNullSafe(col("url")),
            "pages": count("*").over(so_far),
            "records": F.sum("size").over(so_far) - col("size"),
        }
    )
    head = last(
        when(col("opens_run"), struct("url", "pages", "records")), ignorenulls=True
    ).over(so_far)
    within_run = _distance_struct(
        col("pages") - col("head.pages"), col("records") - col("head.records")
    )
    return pages.withColumn("head", head).select(
        *links.columns,
        "is_start",
        col("head.url").alias("run"),
        within_run.alias("within_run"),
    )


def _find_reachable_runs(runs: DataFrame, chain: Sequence[str]) -> DataFrame:
    """Give each reachable run its `distance` from the start.

    After k passes, `jump` is the run 2^k links ahead, `span` is the way there, and the first 2^k runs
    have a distance. The walk ends when every jump leads past an end or, in a loop, reaches no new run.
    """
    is_open_end = isnotnull("distance") & isnotnull("jump")
    runs, going_on = materialize_with_count(runs, is_open_end)
    while going_on:
        arrivals = (
            runs.filter(isnotnull("distance") & isnotnull("jump"))
            .groupBy(*chain, col("jump").alias("run"))
            .agg(F.min(_add_distances("distance", "span")).alias("arrival"))
        )
        onward = runs.select(
            *chain,
            col("run").alias("jump"),
            col("jump").alias("onward_jump"),
            col("span").alias("onward_span"),
        )
        doubled = lookup_join(
            runs.join(arrivals, [*chain, "run"], "left"),
            onward,
            [*chain, "jump"],
            "left",
        ).select(
            *chain,
            "run",
            col("onward_jump").alias("jump"),
            _add_distances("span", "onward_span").alias("span"),
            coalesce("distance", "arrival").alias("distance"),
            (isnull("distance") & isnotnull("arrival")).alias("is_new"),
        )
        runs, counts = materialize_with_metrics(
            doubled, new=count_if("is_new"), open_ends=count_if(is_open_end)
        )
        going_on = counts["new"] and counts["open_ends"]
    return runs.filter(isnotnull("distance"))
