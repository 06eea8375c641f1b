"""Test the sharded language model against a reference Kneser-Ney model, and the quality filter on synthetic junk text."""

import math
import tracemalloc
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from duebook.llm import kneser_ney
from duebook.llm.arrays import KeyIndex
from duebook.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_perplexities,
    train_language_model,
)
from duebook.llm.quality import PerplexityThreshold, assess_quality
from duebook.llm.tallies import pack, unpack
from duebook.llm.vocabulary import (
    BOUNDARY,
    FIRST_SHAPE_ID,
    FIRST_WORD_ID,
    SHORT_TOKEN_LIMIT,
    REPEAT_TOKEN,
    Vocabulary,
    pack_tokens,
    to_short_tokens,
    unpack_tokens,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SyntheticTextGenerator, documents

LONG_TOKENS_ONLY = Vocabulary(
    np.zeros(0, np.uint64), np.arange(FIRST_WORD_ID, dtype=np.uint8)
)


class ReferenceNgramModel:
    def __init__(self, trigrams: list[tuple], shapes: dict[int, int]):
        self.size = FIRST_WORD_ID + len(shapes)
        counts = {3: Counter(ngram for ngram in trigrams if ngram[-1] != REPEAT_TOKEN)}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        counts[1].update(
            [(shape,) for word, shape in shapes.items() if counts[1][(word,)] == 1]
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order, ngram_counts in counts.items():
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_of_counts = Counter(ngram_counts.values())
            self.discounts[order] = FALLBACK_DISCOUNTS
            if all(count_of_counts[count] for count in (1, 2, 3, 4)):
                scale = count_of_counts[1] / (
                    count_of_counts[1] + 2 * count_of_counts[2]
                )
                estimates = [
                    count
                    - (count + 1)
                    * scale
                    * count_of_counts[count + 1]
                    / count_of_counts[count]
                    for count in (1, 2, 3)
                ]
                self.discounts[order] = (
                    (0, *estimates) if min(estimates) > 0 else FALLBACK_DISCOUNTS
                )

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / self.size
        )
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def surprisal(self, ngram: tuple) -> float:
        return -math.log(
            self.probability(ngram)
            / (self.size if REPEAT_TOKEN <= ngram[-1] < FIRST_WORD_ID else 1)
        )


@pytest.mark.parametrize("short_tokens", [FIRST_WORD_ID + 1, 700, SHORT_TOKEN_LIMIT])
def test_sharded_perplexities_match_reference_model(spark, short_tokens):
    generator = SyntheticTextGenerator()
    trusted_texts = [
        *(generator.text(80) for _ in range(100)),
        *EDGE_CASE_TEXTS,
        "ka " * 9,
    ]
    model = train_language_model(documents(spark, trusted_texts), short_tokens)
    seen_tokens = model.vocabulary.trigrams(
        pa.array([text or "" for text in trusted_texts])
    ).last
    seen_tokens = seen_tokens[seen_tokens >= FIRST_WORD_ID]
    shapes = dict(
        zip(
            seen_tokens.tolist(),
            model.vocabulary.shapes[to_short_tokens(seen_tokens)].tolist(),
        )
    )
    assert len(shapes) == len(
        {word for text in trusted_texts for word in (text or "").encode().split()}
    )

    def extract_trigrams(*texts: str | None) -> list[tuple]:
        ngrams = model.vocabulary.trigrams(pa.array([text or "" for text in texts]))
        return list(
            zip(
                *(
                    np.where(
                        np.isin(column, seen_tokens),
                        column.view(np.int64),
                        to_short_tokens(column),
                    ).tolist()
                    for column in ngrams
                )
            )
        )

    known_token = extract_trigrams("ka")[0][2]
    assert known_token >= FIRST_WORD_ID and extract_trigrams(None) == [(BOUNDARY,) * 3]
    tokens = [ngram[2] for ngram in extract_trigrams("ka ka ka ka Xy", "ka")]
    assert tokens == [
        known_token,
        known_token,
        REPEAT_TOKEN,
        REPEAT_TOKEN,
        FIRST_SHAPE_ID + 3,
        BOUNDARY,
        known_token,
        BOUNDARY,
    ]

    reference_model = ReferenceNgramModel(extract_trigrams(*trusted_texts), shapes)
    assert FALLBACK_DISCOUNTS not in (
        reference_model.discounts[2],
        reference_model.discounts[3],
    )
    all_tokens = [*range(FIRST_WORD_ID), *shapes]
    assert sum(
        reference_model.probability((known_token, known_token, token))
        for token in all_tokens
    ) == pytest.approx(1)

    texts = [
        *trusted_texts[:5],
        *(generator.text(40) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        "ka " * 9,
    ]
    ids = [(-3) ** (i % 39) + i for i in range(len(texts))]
    trigrams_by_id = {
        doc_id: extract_trigrams(
            *(text for text_id, text in zip(ids, texts) if text_id == doc_id)
        )
        for doc_id in ids
    }
    expected = [
        (
            doc_id,
            len(ngrams),
            pytest.approx(
                sum(map(reference_model.surprisal, ngrams)) / len(ngrams), abs=1e-3
            ),
        )
        for doc_id, ngrams in sorted(trigrams_by_id.items())
    ]
    assert (
        to_sorted_tuples(
            compute_perplexities(documents(spark, texts, ids), model, lane_tokens=50)
        )
        == expected
    )


def test_trusted_words_have_lower_perplexity_than_unseen_word_of_same_shape(spark):
    words = [f"w{i}" for i in range(70_000)]
    model = train_language_model(
        documents(spark, [" ".join(words), " ".join(reversed(words)), "ka once1 ri"])
    )
    *trusted_scores, unseen_score = (
        row[2]
        for row in to_sorted_tuples(
            compute_perplexities(documents(spark, [*words, "once1", "never1"]), model)
        )
    )
    assert max(trusted_scores) < unseen_score
    assert model.unigrams.size == FIRST_WORD_ID + len(words) + 3


def test_scoring_handles_partition_with_no_requests_in_a_wave(spark):
    docs = documents(spark, [SyntheticTextGenerator().text(20)] * 200)
    scores = compute_perplexities(
        docs.union(documents(spark, [""], [-1])),
        train_language_model(docs),
        lane_tokens=500,
    )
    assert [row[:2] for row in to_sorted_tuples(scores)] == [
        (-1, 1),
        *((doc_id, 21) for doc_id in range(200)),
    ]


def test_shard_scoring_peak_memory_is_under_100_bytes_per_trigram():
    num_trigrams = 1_100_000
    indices = np.arange(num_trigrams, dtype=np.uint64)
    ones = np.ones(num_trigrams, np.int64)
    ngrams = [
        FIRST_WORD_ID + tokens
        for tokens in (indices // 1000, indices % 1000, indices % 7)
    ]
    counts = pa.table(
        {
            "order": [3],
            "tokens": [list(map(pack_tokens, ngrams))],
            "counts": [pack(ones)],
        }
    )
    token_columns = {
        name: [pack_tokens(tokens[::1000])]
        for name, tokens in zip(("middle", "first", "last"), ngrams)
    }
    requests = pa.table(
        {
            "doc_ids": [pack(ones[::1000])],
            "sizes": [pack(ones[::1000])],
            **token_columns,
        }
    )
    discounts = np.array(FALLBACK_DISCOUNTS)
    unigrams = kneser_ney.UnigramStats(
        num_trigrams, 0, discounts, 1.0, np.zeros(FIRST_WORD_ID, np.int64)
    )

    tracemalloc.start()
    try:
        _, _, surprisals = kneser_ney._answer(
            unigrams, {2: discounts, 3: discounts}, requests, counts
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert surprisals.tolist() == [round(1000 * math.log(2))] * (num_trigrams // 1000)
    assert peak_bytes < 100 * num_trigrams


def test_token_packing_round_trip():
    long_tokens = LONG_TOKENS_ONLY.trigrams(
        pa.array([" ".join([SyntheticTextGenerator().text(500), *EDGE_CASE_TEXTS[1:]])])
    ).last[:-1]
    short_tokens = np.array(
        [
            BOUNDARY,
            REPEAT_TOKEN,
            FIRST_WORD_ID,
            255,
            256,
            1 << 16,
            1 << 24,
            (1 << 31) - 1,
        ],
        np.uint64,
    )
    for tokens in (
        short_tokens[:0],
        short_tokens,
        long_tokens,
        np.concatenate([long_tokens, short_tokens, long_tokens])[::3],
    ):
        assert unpack_tokens(pack_tokens(tokens)).tolist() == tokens.tolist()


def test_context_and_repeat_detection_reset_at_text_boundaries():
    boundary, (ka, ri, _) = (
        BOUNDARY,
        LONG_TOKENS_ONLY.trigrams(pa.array(["ka ri"])).last.tolist(),
    )
    tokens_by_text = {
        "ka ka": [ka, ka],
        "ka": [ka],
        "": [],
        " ": [],
        "\t": [],
        "ka ka ka ka ri": [ka, ka, REPEAT_TOKEN, REPEAT_TOKEN, ri],
    }
    padded_sequences = [
        [boundary, boundary, *tokens, boundary] for tokens in tokens_by_text.values()
    ]
    expected = [
        ngram
        for sequence in padded_sequences
        for ngram in zip(sequence, sequence[1:], sequence[2:])
    ]
    assert (
        list(
            zip(
                *(
                    tokens.tolist()
                    for tokens in LONG_TOKENS_ONLY.trigrams(
                        pa.array(list(tokens_by_text))
                    )
                )
            )
        )
        == expected
    )


def test_request_waves_cover_all_trigrams_without_tokenizing_full_batch_at_once(
    monkeypatch,
):
    monkeypatch.setattr(
        kneser_ney.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    generator = SyntheticTextGenerator()
    num_docs = 1000
    words_per_doc = 499
    num_shards = 32
    num_waves = 4
    batch = pa.record_batch(
        {
            "doc_id": range(num_docs),
            "text": [generator.text(words_per_doc) for _ in range(num_docs)],
        }
    )
    broadcast_stub = SimpleNamespace(
        value=(
            LONG_TOKENS_ONLY,
            kneser_ney.Placement.by_frequency(np.ones(FIRST_WORD_ID), num_shards),
        )
    )

    tracemalloc.start()
    try:
        requests = [
            kneser_ney._build_requests(
                broadcast_stub, np.arange(num_shards + 1), wave, num_waves, batch
            )
            for wave in range(num_waves)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    trigrams_per_doc = np.zeros(num_docs, np.uint64)
    for _, doc_ids, sizes, *_ in (row for columns in requests for row in zip(*columns)):
        trigrams_per_doc[np.cumsum(unpack(doc_ids))] += unpack(sizes)
    assert trigrams_per_doc.tolist() == [words_per_doc + 1] * num_docs
    assert peak_bytes < 40 * num_docs * words_per_doc


def test_lookups_are_batched_across_small_requests(monkeypatch):
    num_trigrams, num_rows = 200, 500
    tokens = pack_tokens(FIRST_WORD_ID + np.arange(num_trigrams, dtype=np.uint64))
    ones = np.ones(num_trigrams, np.int64)
    counts = pa.table({"order": [3], "tokens": [[tokens] * 3], "counts": [pack(ones)]})
    doc_ids = [pack(np.array([doc_id])) for doc_id in range(num_rows)]
    sizes = [pack(np.array([num_trigrams]))] * num_rows
    token_columns = dict.fromkeys(("first", "middle", "last"), [tokens] * num_rows)
    requests = pa.table({"doc_ids": doc_ids, "sizes": sizes, **token_columns})
    discounts = np.array(FALLBACK_DISCOUNTS)
    unigrams = kneser_ney.UnigramStats(
        1_000_000, 0, discounts, 1.0, np.zeros(FIRST_WORD_ID, np.int64)
    )

    lookup_sizes, original_get = [], KeyIndex.get
    monkeypatch.setattr(
        KeyIndex,
        "get",
        lambda index, keys: lookup_sizes.append(len(keys)) or original_get(index, keys),
    )
    responses = kneser_ney._answer(
        unigrams, {2: discounts, 3: discounts}, requests, counts
    )
    assert responses.T.tolist() == [
        [doc_id, num_trigrams, num_trigrams * round(1000 * math.log(2))]
        for doc_id in range(num_rows)
    ]
    # The requests form two blocks; expect six lookups per block rather than per row.
    assert len(lookup_sizes) == 2 * 6 and max(lookup_sizes) < num_trigrams * num_rows


def test_per_language_threshold_rejects_junk_and_keeps_clean_documents(spark):
    ka_generator = SyntheticTextGenerator(1, "ka")
    ol_generator = SyntheticTextGenerator(1, "ol")
    trusted_docs = documents(spark, [ka_generator.text(100) for _ in range(200)])
    junk_texts = [
        "!! ".join(ka_generator.words(60)).upper(),
        " | ".join(ka_generator.words(60)),
        "ka " * 80,
        ka_generator.text(200) + " #$%" * 150_000,
    ]
    texts = [
        *junk_texts,
        *(ka_generator.text(100) for _ in range(40)),
        *(ol_generator.text(100) for _ in range(20)),
        None,
        "twice",
        "twice",
        "x",
    ]
    ids = [*range(len(texts) - 3), -1, -1, None]
    langs = ["ka"] * 44 + ["ol"] * 20 + [None] * 4
    rows = assess_quality(
        documents(spark, texts, ids, langs), trusted_docs, PerplexityThreshold(70, 8)
    ).collect()
    assert len(rows) == len(texts)
    assert sorted(row.doc_id for row in rows if not row.kept) == [0, 1, 2, 3]
    for lang in ("ka", "ol", None):
        lang_scores = sorted(
            (row.perplexity, row.perplexity_limit)
            for row in rows
            if row.lang == lang and row.perplexity
        )
        perplexity, limit = lang_scores[math.ceil(len(lang_scores) * 70 / 100) - 1]
        assert limit == pytest.approx(8 * perplexity, rel=1e-3)
