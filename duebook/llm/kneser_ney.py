"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing.

The estimates follow Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). No words or n-grams are pruned, so the count tables of all three orders grow with the
training data and are never collected to the driver. To score a corpus, each trigram is routed to the shard
that holds its context, and the per-shard sums are aggregated by document.

Each middle token is assigned shards in proportion to its training frequency, and its contexts are
hash-partitioned across them by the first token. The token's bigram counts, and the unigram counts of the
tokens in those bigrams, are replicated to each of those shards.

Only out-of-vocabulary words are scored by word shape. As in Good-Turing estimation, singletons are a
proxy for unseen words: a shape's unigram count is the number of words of that shape with a count of 1.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, isnotnull, octet_length, sequence

from duebook.functions.numbers import integer_array_literal
from duebook.llm.arrays import (
    KeyIndex,
    segment_offsets,
    distinct,
    group_indices_by_label,
    lexicographic_argsort,
    mix64,
    segment_ids,
    concat_ranges,
    run_starts,
    tally,
)
from duebook.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    map_cogroups,
    map_texts,
    slice_text_batches,
    select_texts,
)
from duebook.llm.tallies import pack, pack_deltas, unpack
from duebook.llm.vocabulary import (
    COUNTING_SLICE_BYTES,
    FIRST_WORD_ID,
    SHORT_TOKEN_LIMIT,
    REPEAT_TOKEN,
    Vocabulary,
    pack_tokens,
    hash_to_buckets,
    to_short_tokens,
    unpack_tokens,
)
from duebook.llm.worker_memory import release_unused_memory
from duebook.session import bind_to_cloned_session
from duebook.storage.scratch import materialize

# Discounts for counts 0, 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_MIN_SHARDS = 32
_TRIGRAM_BATCH_SIZE = 1 << 16
_REQUEST_SCHEMA = (
    "lane int, doc_ids binary, sizes binary, first binary, middle binary, last binary"
)

# N-gram counts, with one packed array per token position, ordered middle, first, last.
_NGRAM_SCHEMA = "shard int, order int, tokens array<binary>, counts binary"
_NgramCounts = tuple[list[np.ndarray], np.ndarray]

# Surprisals are summed as fixed-point integers so that totals do not depend on how the corpus is partitioned.
_UNITS_PER_NAT = 1000

# Fraction of documents sampled to estimate the load per shard. Does not affect results.
_LOAD_SAMPLE_FRACTION = 0.05

# A large corpus is read in several passes (waves), each for a subset of shards, to limit shuffle data on disk.
_MAX_WAVES = 4
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Placement:
    """The first shard and shard count assigned to each short middle token. Long tokens hash to a single shard."""

    first_shards: np.ndarray
    spans: np.ndarray
    shards: int

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray, num_shards: int) -> "Placement":
        """Assign each token a contiguous range of shards proportional to its frequency."""
        shares = num_shards * frequencies / (frequencies.sum() + 1)
        first_shards = (np.cumsum(shares) - shares).astype(np.int64)
        spans = np.clip(np.ceil(shares), 1, num_shards - first_shards)
        dtype = np.min_scalar_type(num_shards)
        return cls(first_shards.astype(dtype), spans.astype(dtype), num_shards)

    def shards_of(self, middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the shard count for each token."""
        long_indices = np.flatnonzero(middle >= len(self.spans))
        first_shards = self.first_shards.take(
            middle.view(np.int64), mode="clip"
        ).astype(np.int64)
        spans = self.spans.take(middle.view(np.int64), mode="clip").astype(np.int64)
        first_shards[long_indices], spans[long_indices] = (
            hash_to_buckets(middle[long_indices], self.shards),
            1,
        )
        return first_shards, spans

    def shard_of(self, first: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """Return the shard that holds each context."""
        first_shards, spans = self.shards_of(middle)
        return first_shards + hash_to_buckets(first, spans)


@dataclass(frozen=True)
class UnigramStats:
    """Statistics for converting unigram counts to probabilities. `size` is the vocabulary size."""

    size: int
    total: int
    discounts: np.ndarray
    left_over: float
    shape_counts: np.ndarray

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed probabilities for the given unigram counts."""
        return (counts - self.discounts[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.left_over / self.size

    def of_unseen(self) -> np.ndarray:
        """Return the probabilities of an unseen boundary, the repeat token and an unseen word of each shape."""
        return self.probabilities(self.shape_counts) / np.where(
            np.arange(FIRST_WORD_ID) >= REPEAT_TOKEN, self.size, 1
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` holds raw counts for `order` 3 and continuation counts for orders 1 and 2."""

    vocabulary: Vocabulary
    placement: Placement
    counts: DataFrame
    unigrams: UnigramStats
    discounts: dict[int, np.ndarray]


def train_language_model(
    docs: DataFrame,
    short_token_limit: int = SHORT_TOKEN_LIMIT,
    shard_bytes: int = 1 << 23,
) -> LanguageModel:
    """Train an unpruned trigram model on trusted documents, with roughly one shard per `shard_bytes` of text.

    Duplicate rows each count, and trigrams ending in the repeat token are skipped. Empty input gives a uniform model.
    `short_token_limit` caps the broadcast size and does not affect results.
    """
    texts = _with_shuffle_cleanup(select_texts(docs))
    num_shards = max(
        math.ceil(
            (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) / shard_bytes
        ),
        _MIN_SHARDS,
    )
    vocabulary = Vocabulary.learn(texts, short_token_limit, num_shards)
    placement = Placement.by_frequency(
        _count_short_tokens(texts, vocabulary), num_shards
    )
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, placement))

    trigrams = materialize(
        _summed(
            map_texts(
                texts,
                partial(_count_trigrams, shared),
                _NGRAM_SCHEMA,
                COUNTING_SLICE_BYTES,
            )
        )
    )
    bigrams = materialize(
        _summed(
            map_batches(trigrams, partial(_count_continuations, shared), _NGRAM_SCHEMA)
        )
    )
    unigrams = materialize(
        _summed(
            map_batches(bigrams, partial(_count_continuations, shared), _NGRAM_SCHEMA)
        )
    )

    summarize = partial(_summarize, shared)
    summaries = map_batches(
        trigrams.union(bigrams).union(unigrams), summarize, "index long, count long"
    )
    histograms, (num_words, total), shape_counts = np.split(
        _to_dense_counts(summaries, 20 + FIRST_WORD_ID), [18, 20]
    )
    histograms = histograms.reshape(3, 6)
    histograms[0] += _histogram(shape_counts)
    discounts = {
        order: estimate_discounts(histograms[order - 1, 1:5]) for order in (1, 2, 3)
    }
    total += shape_counts.sum()
    backoff_weight = (
        histograms[0] @ discounts[1][np.minimum(np.arange(6), 3)] / total
        if total
        else 1.0
    )
    unigram_stats = UnigramStats(
        FIRST_WORD_ID + int(num_words),
        int(total),
        discounts[1],
        backoff_weight,
        shape_counts,
    )

    requests = map_batches(
        bigrams,
        partial(_build_unigram_requests, shared),
        "shard int, asker int, tokens binary",
    )
    unigram_replicas = materialize(
        map_cogroups(requests, unigrams, "shard", _lookup_unigrams, _NGRAM_SCHEMA)
    )
    counts = trigrams.union(
        map_batches(bigrams, partial(_replicate_bigrams, shared), _NGRAM_SCHEMA)
    ).union(unigram_replicas)
    return LanguageModel(vocabulary, placement, counts, unigram_stats, discounts)


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, lane_tokens: int = 1 << 23
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and `log_perplexity` (mean surprisal in nats) for each distinct non-null id.

    End-of-text counts as a token, so empty texts also get a perplexity. Rows with the same id are aggregated.
    Tokens that represent many words (word shapes and the repeat token) have their probability divided by the
    vocabulary size. To handle skew, a shard receiving more than `lane_tokens` trigrams gets several replicas (lanes).
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.placement)
    )
    texts = _with_shuffle_cleanup(select_texts(docs).filter(isnotnull("doc_id")))

    def measure_load(batch: pa.RecordBatch) -> Columns:
        vocabulary, placement = shared.value
        first, middle, _ = vocabulary.trigrams(batch["text"])
        return tally(placement.shard_of(first, middle))

    sample = select_texts(docs.sample(_LOAD_SAMPLE_FRACTION, seed=0))
    loads = (
        _to_dense_counts(
            map_texts(sample, measure_load, "index long, count long"),
            model.placement.shards,
        )
        / _LOAD_SAMPLE_FRACTION
    )
    lane_bounds = segment_offsets((loads // lane_tokens + 1).astype(np.int64))

    waves = min(int(loads.sum() // lane_tokens) + 1, _MAX_WAVES)
    first_lanes = integer_array_literal(lane_bounds.tolist(), "int")
    lanes = sequence(get(first_lanes, "shard"), get(first_lanes, col("shard") + 1) - 1)
    score_lane = partial(
        _run_and_release_memory, _answer, model.unigrams, model.discounts
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_tokens", "surprisal")]

    def score_wave(wave: int) -> DataFrame:
        build_requests = partial(_build_requests, shared, lane_bounds, wave, waves)
        requests = map_texts(
            texts, build_requests, _REQUEST_SCHEMA, COUNTING_SLICE_BYTES
        )
        counts = model.counts.filter(col("shard") % waves == wave).withColumn(
            "lane", explode(lanes)
        )
        partial_sums = map_cogroups(
            requests,
            counts,
            "lane",
            score_lane,
            "doc_id long, n_tokens long, surprisal long",
        )
        return materialize(
            partial_sums.groupBy("doc_id").agg(*sum_exprs), docs.sparkSession
        )

    scores = (
        reduce(DataFrame.union, map(score_wave, range(waves)))
        .groupBy("doc_id")
        .agg(*sum_exprs)
    )
    shared.destroy()
    mean_surprisal = col("surprisal") / col("n_tokens") / _UNITS_PER_NAT
    return scores.select("doc_id", "n_tokens", mean_surprisal.alias("log_perplexity"))


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if counts_of_counts.all():
        counts = np.arange(1, 4)
        scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
        discounts = (
            counts - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.append(0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


class _NgramTable:
    """Lookup table for a shard's n-grams of one order. N-grams are sorted by context, then by last token."""

    def __init__(self, rows: pa.Table, order: int, discounts: np.ndarray) -> None:
        ngram_keys, context_keys, starts, counts = _read_ngram_keys(rows, order)
        ngram_discounts = discounts[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        # The last entry of each array is the default for a missing key.
        self._left_over = np.append(
            np.add.reduceat(ngram_discounts, starts) / totals, 1
        )
        self._own_shares = np.append(counts - ngram_discounts, 0)
        # These arrays are shard-sized, so free each before allocating the next to limit peak memory.
        del counts, ngram_discounts
        self._own_shares[:-1] /= np.repeat(
            totals, np.diff(starts, append=len(ngram_keys))
        )
        del starts, totals
        self._grams = KeyIndex(ngram_keys)
        self._contexts = KeyIndex(context_keys)

    def interpolate(
        self, contexts: np.ndarray, last: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        indices = self._contexts.get(contexts)
        probs = self._left_over[indices] * lower_order_probs
        seen = np.flatnonzero(indices != KeyIndex.MISSING)
        probs[seen] += self._own_shares[
            self._grams.get(_ngram_key(contexts[seen], last[seen]))
        ]
        return probs


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Bind the DataFrame to a session that deletes each query's shuffle files as soon as the query finishes."""
    return bind_to_cloned_session(df, _SHUFFLE_CLEANUP_CONF)


def _run_and_release_memory(
    work: Callable[..., Columns], *arguments: object
) -> Columns:
    """Run `work` on a shard, then release the memory used by its tables."""
    columns = work(*arguments)
    release_unused_memory()
    return columns


def _ngram_key(*tokens: np.ndarray) -> np.ndarray:
    """Return the token itself for a unigram, or a 64-bit hash for a longer n-gram."""
    key = tokens[0]
    for token in tokens[1:]:
        key = mix64(key) + token
    return key


def _aggregate_ngrams(
    ngrams: Sequence[np.ndarray], counts: np.ndarray, reducer: np.ufunc = np.add
) -> _NgramCounts:
    """Return the distinct n-grams in ascending order, with their counts aggregated by `reducer`."""
    sort_order = lexicographic_argsort(ngrams)
    starts = run_starts(_ngram_key(*ngrams)[sort_order])
    return [tokens[sort_order[starts]] for tokens in ngrams], reducer.reduceat(
        counts[sort_order], starts
    )


def _pack_ngram_row(
    shard: int, ngrams: Iterable[np.ndarray], counts: np.ndarray
) -> tuple:
    tokens = list(map(pack_tokens, ngrams))
    return shard, len(tokens), tokens, pack(counts)


def _pack_ngram_rows(
    shards: np.ndarray, ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> Columns:
    rows = (
        _pack_ngram_row(shard, (tokens[idx] for tokens in ngrams), counts[idx])
        for shard, idx in group_indices_by_label(shards)
    )
    return list(zip(*rows))


def _read_ngrams(
    rows: pa.Table | pa.RecordBatch, order: int, reducer: np.ufunc = np.add
) -> _NgramCounts:
    """Unpack the rows of the given order into sorted, distinct n-grams and their aggregated counts."""
    parts = [
        [*map(unpack_tokens, row["tokens"]), unpack(row["counts"]).view(np.int64)]
        for row in rows.filter(pc.equal(rows["order"], order)).to_pylist()
    ]
    if not parts:
        return [np.zeros(0, np.uint64)] * order, np.zeros(0, np.int64)
    if len(parts) == 1:
        return parts[0][:-1], parts[0][-1]
    *ngrams, counts = map(np.concatenate, zip(*parts))
    del parts
    return _aggregate_ngrams(ngrams, counts, reducer)


def _read_ngram_keys(
    rows: pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram keys, distinct context keys, context start offsets and counts for the given order."""
    (*contexts, last), counts = _read_ngrams(rows, order)
    contexts = _ngram_key(*contexts)
    ngram_keys = _ngram_key(contexts, last)
    starts = run_starts(contexts)
    return ngram_keys, contexts[starts], starts, counts


def _summed(counts: DataFrame) -> DataFrame:
    """Aggregate partial counts of a single n-gram order into one row per shard."""

    def sum_counts(rows: pa.Table) -> Columns:
        return [
            [value]
            for value in _pack_ngram_row(
                rows["shard"][0].as_py(), *_read_ngrams(rows, rows["order"][0].as_py())
            )
        ]

    return map_groups(
        counts, "shard", partial(_run_and_release_memory, sum_counts), _NGRAM_SCHEMA
    )


def _to_dense_counts(counts: DataFrame, size: int) -> np.ndarray:
    """Sum `count` by `index` into a dense array. Every index must be less than `size`."""
    totals = counts.groupBy("index").agg(F.sum("count").alias("count")).toArrow()
    dense_counts = np.zeros(size, np.int64)
    dense_counts[totals["index"].to_numpy()] = totals["count"].to_numpy()
    return dense_counts


def _iter_rows(batches: Batches) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _count_short_tokens(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count how often each short token occurs as the middle token of a trigram."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        middle = vocabulary.trigrams(batch["text"]).middle
        return tally(middle[middle < len(vocabulary.shapes)].view(np.int64))

    return _to_dense_counts(
        map_texts(texts, count_batch, "index long, count long", COUNTING_SLICE_BYTES),
        len(vocabulary.shapes),
    )


def _count_trigrams(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    """Count trigrams per shard. Sorting by middle token compresses well, as each shard has few distinct ones."""
    vocabulary, placement = shared.value
    first, middle, last = vocabulary.trigrams(batch["text"])
    included = np.flatnonzero(last != REPEAT_TOKEN)
    ngrams, counts = _aggregate_ngrams(
        [middle[included], first[included], last[included]], np.ones_like(included)
    )
    return _pack_ngram_rows(placement.shard_of(ngrams[1], ngrams[0]), ngrams, counts)


def _count_continuations(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield continuation counts: the number of distinct n-grams ending in each (n-1)-gram."""
    _, placement = shared.value
    for row in _iter_rows(batches):
        (middle, *first, last), counts = _read_ngrams(row, row["order"][0].as_py())
        ngrams, counts = _aggregate_ngrams(
            [middle, last] if first else [last], np.ones_like(counts)
        )
        shards = (
            placement.shard_of(ngrams[1], ngrams[0])
            if first
            else hash_to_buckets(ngrams[0], placement.shards)
        )
        yield _pack_ngram_rows(shards, ngrams, counts)


def _replicate_bigram_row(
    placement: Placement, row: pa.RecordBatch
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Replicate each bigram to every shard of its middle token, returning the shards, tokens and counts."""
    ngrams, counts = _read_ngrams(row, 2)
    first_shards, spans = placement.shards_of(ngrams[0])
    source_indices = segment_ids(spans)
    return (
        concat_ranges(first_shards, spans),
        [tokens[source_indices] for tokens in ngrams],
        counts[source_indices],
    )


def _replicate_bigrams(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    _, placement = shared.value
    return (
        _pack_ngram_rows(*_replicate_bigram_row(placement, row))
        for row in _iter_rows(batches)
    )


def _build_unigram_requests(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield lookup requests for the tokens in each shard's bigrams, keyed by the shard holding their counts."""
    _, placement = shared.value
    for row in _iter_rows(batches):
        requesters, (middle, last), _ = _replicate_bigram_row(placement, row)
        for requester, indices in group_indices_by_label(requesters):
            tokens = distinct(np.append(middle[indices], last[indices]))
            shards = dict(
                group_indices_by_label(hash_to_buckets(tokens, placement.shards))
            )
            yield list(shards), [requester] * len(shards), [
                pack_tokens(tokens[idx]) for idx in shards.values()
            ]


def _lookup_unigrams(wanted: pa.Table, unigrams: pa.Table) -> Columns:
    (tokens,), counts = _read_ngrams(unigrams, 1)
    # Default to zero: the repeat token can start a bigram but has no unigram count.
    token_index, counts, requested = (
        KeyIndex(tokens),
        np.append(counts, 0),
        wanted["tokens"].to_pylist(),
    )
    packed_counts = [
        pack(counts[token_index.get(unpack_tokens(packed))]) for packed in requested
    ]
    return (
        wanted["asker"],
        [1] * len(requested),
        [[packed] for packed in requested],
        packed_counts,
    )


def _histogram(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of counts with bins 0, 1, 2, 3, 4 and 5+."""
    return np.bincount(np.minimum(counts, 5), minlength=6)


def _summarize(shared: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Yield statistics indexed as follows: per-order histograms, distinct word count, unigram total, shape counts."""
    vocabulary, _ = shared.value
    for row in _iter_rows(batches):
        order = row["order"][0].as_py()
        (tokens, *_), counts = _read_ngrams(row, order)
        yield 6 * (order - 1) + np.arange(6), _histogram(counts)
        if order == 1:
            is_word = tokens >= FIRST_WORD_ID
            shape_counts = np.bincount(
                vocabulary.shapes[to_short_tokens(tokens[is_word & (counts == 1)])],
                minlength=FIRST_WORD_ID,
            )
            yield 18 + np.arange(2 + FIRST_WORD_ID), np.append(
                [is_word.sum(), counts.sum()], shape_counts
            )


def _extract_wave_trigrams(
    shared: Broadcast, in_wave: np.ndarray, batch: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the shard, document id and three tokens of each trigram whose shard is in the current wave."""
    vocabulary, placement = shared.value
    trigrams = vocabulary.trigrams(batch["text"])
    doc_ids = np.repeat(batch["doc_id"].to_numpy().view(np.uint64), trigrams.sizes)
    shards = placement.shard_of(trigrams.first, trigrams.middle)
    indices = np.flatnonzero(in_wave.take(shards))
    return [column.take(indices) for column in (shards, doc_ids, *trigrams)]


def _build_requests(
    shared: Broadcast,
    lane_bounds: np.ndarray,
    wave: int,
    waves: int,
    batch: pa.RecordBatch,
) -> Columns:
    """Build one row of trigrams per shard in the wave. Lanes are chosen by partition id, so retries are deterministic.

    Large batches compress well, but are tokenized in small slices so that the arrays fit in the CPU cache.
    """
    lanes = lane_bounds[:-1] + TaskContext.get().partitionId() % np.diff(lane_bounds)
    extract_trigrams = partial(
        _extract_wave_trigrams, shared, np.arange(len(lanes)) % waves == wave
    )
    shards, doc_ids, *trigrams = map(
        np.concatenate, zip(*map(extract_trigrams, slice_text_batches([batch])))
    )
    rows = []
    for shard, indices in group_indices_by_label(shards):
        starts = run_starts(doc_ids[indices])
        doc_runs = pack_deltas(doc_ids[indices[starts]]), pack(
            np.diff(starts, append=len(indices))
        )
        rows.append(
            (
                lanes[shard],
                *doc_runs,
                *(pack_tokens(tokens[indices]) for tokens in trigrams),
            )
        )
    return list(zip(*rows)) or [[] for _ in _REQUEST_SCHEMA.split(",")]


def _read_requests(requests: pa.Table) -> Iterator[list[np.ndarray]]:
    """Yield document ids, their trigram counts and the three token arrays, coalescing small rows to batch lookups."""
    parts, num_trigrams = [], 0
    for row_number, row in enumerate(_iter_rows(requests.to_batches()), 1):
        (request,) = row.to_pylist()
        tokens = [unpack_tokens(request[name]) for name in ("first", "middle", "last")]
        parts.append(
            [np.cumsum(unpack(request["doc_ids"])), unpack(request["sizes"]), *tokens]
        )
        num_trigrams += len(tokens[0])
        if num_trigrams >= _TRIGRAM_BATCH_SIZE or row_number == len(requests):
            yield list(map(np.concatenate, zip(*parts)))
            parts, num_trigrams = [], 0


def _answer(
    unigrams: UnigramStats,
    discounts: dict[int, np.ndarray],
    requests: pa.Table,
    counts: pa.Table,
) -> Columns:
    """Compute one shard's contribution to each document's surprisal.

    The shard may lack the last token's unigram, but only if the bigram is unseen, in which case the unigram
    probability is just a multiplicative factor. That factor is divided out and replaced with the middle token's.
    The sum for each text is unchanged, since its middle tokens are a permutation of its last tokens.
    """
    bigrams, trigrams = (
        _NgramTable(counts, order, discounts[order]) for order in (2, 3)
    )
    (known,), known_counts = _read_ngrams(counts, 1, np.maximum)
    known = known[known_counts > 0]
    known_counts = known_counts[known_counts > 0]
    token_index = KeyIndex(known)
    prob_table = np.append(unigrams.of_unseen(), unigrams.probabilities(known_counts))

    def get_unigram_probs(tokens: np.ndarray) -> np.ndarray:
        indices = token_index.get(tokens)
        table_indices = FIRST_WORD_ID + indices
        unseen = np.flatnonzero(indices == KeyIndex.MISSING)
        table_indices[unseen] = np.minimum(
            to_short_tokens(tokens[unseen]), FIRST_WORD_ID - 1
        )
        return prob_table[table_indices]

    results = [np.zeros((3, 0), np.int64)]
    for doc_ids, sizes, first, middle, last in _read_requests(requests):
        unigram_probs = get_unigram_probs(last)
        probs = trigrams.interpolate(
            _ngram_key(middle, first),
            last,
            bigrams.interpolate(middle, last, unigram_probs),
        )
        surprisals = np.rint(
            -_UNITS_PER_NAT * np.log(probs / unigram_probs * get_unigram_probs(middle))
        ).astype(np.int64)
        partial_sums = np.add.reduceat(surprisals, segment_offsets(sizes)[:-1])
        results.append(
            np.stack([doc_ids.view(np.int64), sizes.view(np.int64), partial_sums])
        )
    return np.concatenate(results, axis=1)
