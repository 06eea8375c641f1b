"""Feature vectors for the linear models.

Words and categories are hashed into a fixed number of buckets. This avoids collecting or joining a
vocabulary, and keeps the models small enough to solve from sums computed in one pass over the examples.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    log1p,
)

from duebook.functions import ColumnOrName, as_column
from duebook.functions.text import distinct_words


def tokens(text: ColumnOrName, **categories: ColumnOrName) -> Column:
    """Build a `tokens` column from the text's distinct words and a `name=value` token for each non-null category."""
    category_tokens = [
        concat(lit(f"{name}="), as_column(value).cast("string"))
        for name, value in categories.items()
    ]
    return concat(
        distinct_words(coalesce(text, lit(""))), array_compact(array(*category_tokens))
    ).alias("tokens")


def log_scale_days(days: Column, max_days: int) -> Column:
    """Return log1p of `days`, or 0 if null. Clamping to [0, `max_days`] keeps outlier dates from dominating."""
    return log1p(least(greatest(days, lit(0)), lit(max_days)))


def build_vectorizer(numeric_cols: Sequence[str], num_buckets: int) -> PipelineModel:
    """Build a pipeline that hashes `tokens` and assembles them with the numeric columns into `features`."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="hashed", numFeatures=num_buckets, binary=True
    )
    return PipelineModel(
        [
            hashing_tf,
            VectorAssembler(inputCols=[*numeric_cols, "hashed"], outputCol="features"),
        ]
    )
