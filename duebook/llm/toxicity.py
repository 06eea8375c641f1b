"""A toxicity classifier: logistic regression on character n-grams that are scaled by naive Bayes log-count ratios.

The method follows Wang and Manning, "Baselines and bigrams" (ACL 2012). Features are hashed n-grams of the
lower-cased text. Their values are sublinear term frequencies, log2(1 + occurrences), which distinguish a
repeatedly used stem from an incidental match. Training uses every labelled document: the ratios come from
global counts, and the weights are averaged over models fitted on random shards of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, pmod, xxhash64

from duebook.llm.arrays import segment_offsets, distinct, tally
from duebook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_texts,
    slice_text_batches,
    select_texts,
)
from duebook.llm.count_matrix import CountMatrix
from duebook.llm.descent import minimize
from duebook.llm.selection import filter_by_ids
from duebook.llm.tallies import pack, pack_deltas, unpack
from duebook.llm.text import code_points

NGRAM_LENGTHS = (3, 4, 5)

# A 32-bit key packs the row index within the slice (high bits) and the n-gram's hash bucket (low bits).
_BUCKET_BITS = 21
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NUM_BUCKET_RANGES = 256

_FEATURE_DTYPE = np.dtype([("number", np.int32), ("occurrences", np.uint32)])

# Beyond this signed margin, an example's error is under 2**-54, which is lost to rounding in a probability near 1.
_SATURATION_MARGIN = 38


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    An n-gram is selected as a feature if the G statistic of its counts is at least `least_evidence`;
    below that, its ratio is not statistically significant. The number of hash buckets bounds the model
    size, and `shard_documents` bounds the size of each training task.
    """

    smoothing: float = 1.0
    least_evidence: float = 12.0
    penalty: float = 3.0
    shard_documents: int = 8192


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected features, with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose `toxic` value in `labels` is 0 or 1.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. If either class
    has no examples, the model scores every text with the smoothed fraction of toxic examples.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    benign, toxic = (
        select_texts(
            filter_by_ids(docs, valid_labels.filter(col("toxic") == label)),
            lit(label).alias("toxic"),
        )
        for label in (0, 1)
    )
    examples = benign.union(toxic)
    benign_count, toxic_count = examples.agg(
        *(count_if(col("toxic") == label) for label in (0, 1))
    ).first()
    bias = math.log((toxic_count + 1) / (benign_count + 2))
    if not (benign_count and toxic_count):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), np.zeros(0), bias)

    buckets, ratios = _log_count_ratios(examples, benign_count, toxic_count, config)
    model = ToxicityModel(buckets, ratios, np.zeros(len(buckets)), bias)
    num_shards = math.ceil((benign_count + toxic_count) / config.shard_documents)
    featurized = _with_features(examples, model).withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(num_shards))
    )
    shard_weights = map_groups(
        featurized,
        "shard",
        partial(_fit_shard, model, config.penalty),
        "feature int, weight double",
    )
    averaged = _average_shard_weights(shard_weights)
    return replace(model, weights=averaged[:-1], bias=float(averaged[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and the toxicity probability `score` for each input row. Empty text is scored by the bias alone."""

    def score_batches(batches: Batches) -> Iterator[Columns]:
        feature_index = _build_feature_index(model)
        coefficients = model.ratios * model.weights
        for batch in slice_text_batches(batches):
            rows, features = _features(batch["text"], feature_index)
            feature_values = _strengths(features["occurrences"])
            margins = np.bincount(
                rows, coefficients[features["number"]] * feature_values, len(batch)
            )
            yield batch["doc_id"], _sigmoid(margins + model.bias)

    return map_batches(select_texts(docs), score_batches, "doc_id long, score double")


def _log_count_ratios(
    examples: DataFrame, benign_count: int, toxic_count: int, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that pass the G-test and their toxic-to-benign log-count ratios."""
    packed = map_batches(
        examples, _count_documents, "bucket_range int, benign binary, toxic binary"
    )
    counts = map_batches(
        packed.repartition("bucket_range"),
        _merge_bucket_counts,
        "bucket int, benign long, toxic long",
    )
    benign = col("benign")
    toxic = col("toxic")
    total = benign_count + toxic_count
    per_class_log_likelihood = _log_likelihood(benign, benign_count) + _log_likelihood(
        toxic, toxic_count
    )
    g_statistic = 2 * (
        per_class_log_likelihood - _log_likelihood(benign + toxic, total)
    )
    prior = 2 * config.smoothing / total
    ratio = log((toxic / toxic_count + prior) / (benign / benign_count + prior))
    selected = counts.filter(g_statistic >= config.least_evidence).select(
        "bucket", ratio.alias("ratio")
    )
    selected = selected.toArrow().sort_by("bucket")
    return selected["bucket"].to_numpy().astype(np.int64), selected["ratio"].to_numpy()


def _log_likelihood(successes: Column, trials: int) -> Column:
    """Return the binomial log-likelihood at the observed rate. Spark's log(0) is null, so such terms are coalesced to 0."""
    return sum(
        coalesce(count * log(count / trials), lit(0.0))
        for count in (successes, trials - successes)
    )


def _count_documents(batches: Batches) -> Iterator[Columns]:
    """Count a partition's documents per bucket, packed by bucket range. One row per bucket would inflate the shuffle."""
    counts = np.zeros(2 * _NUM_BUCKETS, np.int32)
    for batch in slice_text_batches(batches):
        rows, buckets = _unpack_keys(distinct(_ngram_keys(batch["text"])))
        np.add.at(
            counts,
            batch["toxic"].to_numpy()[rows] * _NUM_BUCKETS + buckets,
            np.int32(1),
        )
    benign, toxic = counts.reshape(2, _NUM_BUCKET_RANGES, -1)
    nonempty_ranges = np.flatnonzero((benign | toxic).any(axis=1))
    yield nonempty_ranges, list(map(pack, benign[nonempty_ranges])), list(
        map(pack, toxic[nonempty_ranges])
    )


def _merge_bucket_counts(batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(
        (2, _NUM_BUCKET_RANGES, _NUM_BUCKETS // _NUM_BUCKET_RANGES), np.int64
    )
    for batch in batches:
        for row in batch.to_pylist():
            counts[:, row["bucket_range"]] += np.array(
                [unpack(row["benign"]), unpack(row["toxic"])], np.int64
            )
    benign, toxic = counts.reshape(2, _NUM_BUCKETS)
    buckets = np.flatnonzero(benign | toxic)
    yield buckets, benign[buckets], toxic[buckets]


def _with_features(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    feature_index = examples.sparkSession.sparkContext.broadcast(
        _build_feature_index(model)
    )

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        rows, features = _features(batch["text"], feature_index.value)
        by_row = np.split(
            features, segment_offsets(np.bincount(rows, minlength=len(batch)))[1:-1]
        )
        deltas = [
            pack_deltas(row_features["number"].astype(np.uint64))
            for row_features in by_row
        ]
        return (
            batch["doc_id"],
            batch["toxic"],
            deltas,
            [pack(row_features["occurrences"]) for row_features in by_row],
        )

    return map_texts(
        examples,
        featurize_batch,
        "doc_id long, toxic int, gaps binary, occurrences binary",
    )


class _LogLoss:
    """The log loss of a shard's examples, as a function of the weights followed by the bias.

    Examples with a saturated margin contribute nothing to the gradient and are skipped. A step changes a
    margin by at most the step's norm times the example's norm, so the margin is recomputed as soon as its
    lower bound falls below the saturation threshold.
    """

    def __init__(
        self, feature_matrix: CountMatrix, ratios: np.ndarray, toxic: np.ndarray
    ) -> None:
        self._strengths = feature_matrix
        self._ratios = ratios
        self._signs = 2 * toxic - 1
        self._norms = feature_matrix.row_norms(ratios)
        self._last = np.zeros(len(ratios) + 1)
        self._least_margins = np.zeros(len(toxic))

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        step, self._last, margins = (
            parameters - self._last,
            parameters.copy(),
            self._least_margins,
        )
        margins -= self._norms * np.linalg.norm(step[:-1]) + abs(step[-1])
        stale_rows = np.flatnonzero(margins < _SATURATION_MARGIN)
        sums = self._strengths.row_sums(stale_rows, self._ratios * parameters[:-1])
        margins[stale_rows] = self._signs[stale_rows] * (sums + parameters[-1])
        active_rows = np.flatnonzero(margins < _SATURATION_MARGIN)
        errors = -self._signs[active_rows] * _sigmoid(-margins[active_rows])
        return np.append(
            self._ratios * self._strengths.column_sums(active_rows, errors),
            errors.sum(),
        )


def _fit_shard(model: ToxicityModel, penalty: float, examples: pa.Table) -> Columns:
    """Fit the weights, followed by the bias, that minimize the shard's log loss plus an L2 penalty on the weights.

    Features absent from the shard would keep a weight of zero, so they are excluded from the fit and the output.
    """
    examples = examples.sort_by(
        [(name, "ascending") for name in ("doc_id", "gaps", "occurrences")]
    )
    feature_ids = (np.cumsum(unpack(deltas.as_py())) for deltas in examples["gaps"])
    feature_matrix = CountMatrix(
        feature_ids,
        (unpack(packed.as_py()) for packed in examples["occurrences"]),
        _strengths,
    )
    loss = _LogLoss(
        feature_matrix,
        model.ratios[feature_matrix.columns],
        examples["toxic"].to_numpy(),
    )

    def gradient(parameters: np.ndarray) -> np.ndarray:
        return loss.gradient(parameters) + penalty * np.append(parameters[:-1], 0)

    fitted = minimize(
        gradient,
        np.append(np.zeros(len(feature_matrix.columns)), model.bias),
        steps=200,
        rate=0.05,
    )
    return np.append(feature_matrix.columns, len(model.buckets)), fitted


def _average_shard_weights(shard_weights: DataFrame) -> np.ndarray:
    """Average the weights, followed by the bias, over all shards. Each shard has a bias row, which gives the shard count."""
    sums = (
        shard_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("shards"))
        .toArrow()
    )
    return (
        np.bincount(sums["feature"].to_numpy(), sums["weight"].to_numpy())
        / pc.max(sums["shards"]).as_py()
    )


def _build_feature_index(model: ToxicityModel) -> np.ndarray:
    """Map each bucket to its 1-based feature id, or to 0 if the bucket was not selected."""
    feature_index = np.zeros(_NUM_BUCKETS, np.min_scalar_type(len(model.buckets)))
    feature_index[model.buckets] = np.arange(1, len(model.buckets) + 1)
    return feature_index


def _features(
    texts: pa.Array, feature_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs with their occurrence counts, ordered by row."""
    keys = _ngram_keys(texts)
    feature_ids = feature_index.take(keys & (_NUM_BUCKETS - 1))
    matches = np.flatnonzero(feature_ids)
    pairs, occurrences = tally(
        keys[matches] >> _BUCKET_BITS << _BUCKET_BITS | (feature_ids[matches] - 1)
    )
    features = np.empty(len(pairs), _FEATURE_DTYPE)
    rows, features["number"] = _unpack_keys(pairs)
    features["occurrences"] = occurrences
    return rows, features


def _strengths(occurrences: np.ndarray) -> np.ndarray:
    return np.log2(1 + occurrences).astype(np.float32)


def _ngram_keys(texts: pa.Array) -> np.ndarray:
    """Return a packed (row index, bucket) key for each n-gram occurrence."""
    codepoints, sizes = code_points(pc.utf8_lower(texts), padding=" ")
    rows = np.repeat(np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, sizes)
    keys, hashes = [], codepoints * _HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ codepoints[length - 1 :]
        ) * _HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            first_rows = rows[: len(hashes)]
            last_rows = rows[length - 1 :]
            keys.append(
                (first_rows | hashes >> (32 - _BUCKET_BITS))[first_rows == last_rows]
            )
    return np.concatenate(keys)


def _unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> _BUCKET_BITS).astype(np.int64), (keys & (_NUM_BUCKETS - 1)).astype(
        np.int64
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
