"""Percentiles and frequent values, each with a guaranteed error."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    percentile_approx,
)

from duebook.operators.documents import get_overdue_ages

# A frequent-items sketch that tracks m items miscounts by less than this many rows in every m.
_FREQUENCY_ERROR = 3.5


def overdue_percentiles(landings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Percentiles of the days overdue, per run date and project; a null project stands for all of them."""
    shares = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    groups = get_overdue_ages(landings).groupingSets(
        [("run_date", "project_id"), ("run_date",)], "run_date", "project_id"
    )
    summaries = groups.agg(
        count("*").alias("overdue_count"),
        percentile_approx(
            "age", list(shares.values()), math.ceil(1 / rank_error)
        ).alias("ages"),
    )
    percentiles = [col("ages")[index].alias(name) for index, name in enumerate(shares)]
    return summaries.select("run_date", "project_id", "overdue_count", *percentiles)


def recurring_titles(
    landings: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Every title that at least `share` of a day's titled rows have, and none below `share - error`.

    Most titles occur once, so an exact count would shuffle nearly the whole column. A frequent-items
    sketch per day sends a few thousand counters from each task instead.
    """
    threshold = share - error / 2
    most_reported = math.ceil(1 / (share - error))
    tracked = math.ceil(_FREQUENCY_ERROR / (error / 2))
    frequent = call_function(
        "approx_top_k", col("title"), lit(most_reported), lit(tracked)
    )

    days = landings.filter(isnotnull("title")).groupBy("run_date")
    days = days.agg(count("*").alias("titled_rows"), frequent.alias("frequent"))
    titles = days.select(
        "run_date", "titled_rows", inline("frequent").alias("title", "estimated_count")
    )
    recurring = titles.filter(col("estimated_count") >= threshold * col("titled_rows"))
    return recurring.select("run_date", "title", "titled_rows", "estimated_count")
