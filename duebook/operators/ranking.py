"""Select the top N rows per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from duebook.functions import ColumnOrName, as_column


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1.

    Spark also applies a row number limit before the shuffle, so each task emits at most
    `n` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key when sorted by `order_by` descending, with nulls last."""
    return top_per_group(
        df, keys, [as_column(column).desc() for column in order_by], 1, "_place"
    ).drop("_place")
