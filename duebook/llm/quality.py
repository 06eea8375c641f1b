"""Filter documents by per-language perplexity thresholds, using a language model trained on trusted text."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit

from duebook.llm.kneser_ney import compute_perplexities, train_language_model
from duebook.llm.selection import exclude_by_ids
from duebook.operators.joins import lookup_join
from duebook.operators.quantiles import exact_percentiles
from duebook.storage.scratch import materialize_result

_MILLINATS_PER_NAT = 1000


@dataclass(frozen=True)
class PerplexityThreshold:
    """A per-language limit: `tolerance` times the perplexity at `percentile` across that language's documents.

    The percentile must fall within the good-quality documents. A tolerance of 1 rejects a fixed fraction of
    each language; a higher tolerance rejects only outliers, so a clean corpus loses very few documents.
    """

    percentile: int = 70
    tolerance: float = 8.0


def assess_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Return `doc_id`, `lang`, `n_tokens`, `perplexity`, `perplexity_limit` and `kept` for each input row.

    A null `lang` is treated as a separate language, and the limit is inclusive. Rows with the same id get
    the same perplexity. Rows with a null id get a null perplexity and are kept. Trusted documents that also
    appear in `docs` have lower perplexity, so their share of each language should stay below the percentile.
    """

    def score_documents() -> DataFrame:
        languages_df = docs.select(col("doc_id").cast("long").alias("doc_id"), "lang")
        return languages_df.join(
            compute_perplexities(docs, train_language_model(trusted_docs)),
            "doc_id",
            "left",
        )

    scores_df = materialize_result(docs.sparkSession, score_documents)
    scores_df = scores_df.withColumn(
        "level", F.round(col("log_perplexity") * _MILLINATS_PER_NAT).cast("long")
    )
    baseline_df = exact_percentiles(
        scores_df, ["lang"], "level", {"usual_level": threshold.percentile}
    )
    limit = col("usual_level") + round(
        math.log(threshold.tolerance) * _MILLINATS_PER_NAT
    )
    return lookup_join(scores_df, baseline_df, ["lang"], "left").select(
        "doc_id",
        "lang",
        "n_tokens",
        exp(col("level") / _MILLINATS_PER_NAT).alias("perplexity"),
        exp(limit / _MILLINATS_PER_NAT).alias("perplexity_limit"),
        coalesce(col("level") <= limit, lit(True)).alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_docs: DataFrame,
    threshold: PerplexityThreshold = PerplexityThreshold(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with all their original columns."""
    return exclude_by_ids(
        docs, assess_quality(docs, trusted_docs, threshold).filter(~col("kept"))
    )
