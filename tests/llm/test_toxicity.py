"""Test the toxicity classifier on held-out texts. All insults are made-up words."""

import math

import numpy as np
import pyarrow as pa
import pytest

from duebook.frames import create_df_from_tuples
from duebook.llm import toxicity
from duebook.llm.descent import minimize
from duebook.llm.tallies import pack, pack_deltas
from duebook.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SyntheticTextGenerator, documents

INSULTS = ["blorfhead", "snidwit", "grubbox"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_detects_insults_in_unseen_texts_in_variant_forms_and_at_end_of_long_texts(
    spark,
):
    generator = SyntheticTextGenerator()
    insults = ["" if doc_id % 4 else INSULTS[doc_id % 3] for doc_id in range(600)]
    texts = [
        f"{generator.text(20)} {insult} {generator.text(20)}" for insult in insults
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    model = train_toxicity(
        documents(spark, texts),
        create_df_from_tuples(spark, labels, LABELS_SCHEMA),
        TrainingConfig(shard_documents=200),
    )
    # Each insult's n-grams occur in 50 of the 150 toxic documents and in no benign documents.
    assert model.ratios.max() == pytest.approx(
        math.log((50 / 150 + 2 / 600) / (2 / 600))
    )

    toxic = [f"{generator.text(30)} {insult}" for insult in [*INSULTS, "SNIDWITS!"]] + [
        f"{generator.text(90_000)} grubbox"
    ]
    benign = [
        *(generator.text(60) for _ in range(50)),
        generator.text(90_000),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        score
        for _, score in to_sorted_tuples(
            score_toxicity(documents(spark, toxic + benign), model)
        )
    ]
    assert [score >= 0.5 for score in scores] == [True] * len(toxic) + [False] * len(
        benign
    )
    assert 0 < min(scores) and max(scores) <= 1


def test_word_can_be_benign_once_but_toxic_when_repeated(spark):
    generator = SyntheticTextGenerator()

    def make_text(repeats: int) -> str:
        return f"{generator.text(20)} {' '.join(['grubbox'] * repeats)} {generator.text(20)}"

    repeat_counts = [0, 0, 1, 6] * 150
    labels = create_df_from_tuples(
        spark,
        [(doc_id, int(repeats > 1)) for doc_id, repeats in enumerate(repeat_counts)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(
        documents(spark, list(map(make_text, repeat_counts))), labels
    )
    scores = to_sorted_tuples(
        score_toxicity(documents(spark, list(map(make_text, [0, 1, 5, 40]))), model)
    )
    assert [score >= 0.5 for _, score in scores] == [False, False, True, True]


def test_detects_rare_insult_despite_many_stronger_ngram_features(spark):
    generator = SyntheticTextGenerator()
    frequent_toxic_text = "".join(generator.choices("cfjpqv0123456789", k=4000))
    texts = (
        [frequent_toxic_text] * 60
        + [f"{generator.text(20)} snidwit" for _ in range(12)]
        + [generator.text(20) for _ in range(200)]
    )
    labels = create_df_from_tuples(
        spark,
        [(doc_id, int(doc_id < 72)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = train_toxicity(documents(spark, texts), labels)
    scores = to_sorted_tuples(
        score_toxicity(
            documents(spark, [f"{generator.text(20)} snidwit", generator.text(20)]),
            model,
        )
    )
    assert [score >= 0.5 for _, score in scores] == [True, False]
    assert len(model.buckets) > 10_000


def test_scores_equal_prior_when_trained_on_single_class(spark):
    docs = documents(spark, ["fine", "fine", None], ids=[1, 1, None])
    scores = to_sorted_tuples(
        score_toxicity(
            docs,
            train_toxicity(docs, create_df_from_tuples(spark, [(1, 0)], LABELS_SCHEMA)),
        )
    )
    assert scores == [(doc_id, pytest.approx(0.2)) for doc_id in (None, 1, 1)]


@pytest.fixture
def shard() -> tuple[ToxicityModel, np.ndarray, pa.Table]:
    """Return an unfitted model and training examples as both a count matrix and a packed table.

    Odd-indexed features never occur, and two examples are mislabelled.
    """
    rng = np.random.default_rng(0)
    labels = (np.arange(200) % 4 == 0).astype(np.int32)
    ratios = rng.normal(0, 2, 2000)
    lengths = np.linspace(0, 1, 200)
    counts = rng.poisson(
        lengths[:, None] * np.exp(np.outer(labels - 0.5, ratios))
    ).astype(np.uint32)
    counts[:, 1::2], labels[1:3] = 0, 1
    examples = {
        "doc_id": np.arange(200),
        "toxic": labels,
        "gaps": [
            pack_deltas(np.flatnonzero(doc_counts).astype(np.uint64))
            for doc_counts in counts
        ],
        "occurrences": [pack(doc_counts[doc_counts > 0]) for doc_counts in counts],
    }
    return (
        ToxicityModel(np.arange(2000), ratios, np.zeros(2000), -1.0),
        counts,
        pa.table(examples),
    )


def test_fit_shard_skips_confident_examples_and_matches_full_gradient_descent(
    shard, monkeypatch
):
    model, counts, examples = shard
    sigmoid, evaluated_counts = toxicity._sigmoid, []
    inputs = np.column_stack(
        [np.log2(1 + counts).astype(np.float32) * model.ratios, np.ones(len(counts))]
    )

    def compute_full_gradient(parameters: np.ndarray) -> np.ndarray:
        errors = sigmoid(inputs @ parameters) - examples["toxic"].to_numpy()
        return errors @ inputs + 3 * np.append(parameters[:-1], 0)

    monkeypatch.setattr(
        toxicity,
        "_sigmoid",
        lambda margins: evaluated_counts.append(len(margins)) or sigmoid(margins),
    )
    expected = minimize(
        compute_full_gradient,
        np.append(model.weights, model.bias),
        steps=200,
        rate=0.05,
    )
    assert np.bincount(*toxicity._fit_shard(model, 3, examples)) == pytest.approx(
        expected, rel=0, abs=1e-9
    )
    assert sum(evaluated_counts) < 200 * len(examples) / 2


def test_fit_shard_returns_only_features_present_in_shard(shard):
    model, _, examples = shard
    features, _ = toxicity._fit_shard(model, 3, examples)
    assert features.tolist() == [*range(0, 2000, 2), 2000]


def test_average_shard_weights_treats_missing_features_as_zero(spark):
    shard_weights_df = create_df_from_tuples(
        spark,
        [(0, 1.0), (2, 4.0), (3, -1.0), (0, 2.0), (3, -2.0)],
        "feature int, weight double",
    )
    assert toxicity._average_shard_weights(shard_weights_df).tolist() == [
        1.5,
        0,
        2,
        -1.5,
    ]


def test_scores_equal_toxic_base_rate_without_informative_ngrams(spark):
    docs = documents(spark, ["fine"] * 4)
    model = train_toxicity(
        docs,
        create_df_from_tuples(spark, [(0, 1), (1, 0), (2, 0), (3, 0)], LABELS_SCHEMA),
    )
    assert to_sorted_tuples(score_toxicity(docs, model)) == [
        (doc_id, pytest.approx(0.25, abs=1e-3)) for doc_id in range(4)
    ]


def test_document_counts_serialize_compactly_and_merge_exactly():
    generator = SyntheticTextGenerator()
    texts = [
        "".join(generator.choices("abcdefghijklmnop", k=150)) + " grubbox"
        for _ in range(900)
    ]
    examples = pa.record_batch({"text": texts, "toxic": [0, 0, 1] * 300})
    expected = np.zeros((2, toxicity._NUM_BUCKETS), np.int64)
    for example in examples.to_pylist():
        expected[
            example["toxic"],
            np.unique(toxicity._ngram_keys(pa.array([example["text"]]))),
        ] += 1

    (columns,) = toxicity._count_documents([examples])
    packed = pa.record_batch(list(columns), ["bucket_range", "benign", "toxic"])
    assert packed.nbytes < 3 * np.count_nonzero(expected)
    ((buckets, *counts),) = toxicity._merge_bucket_counts([packed, packed])
    assert np.array_equal(buckets, np.flatnonzero(expected.any(axis=0)))
    assert np.array_equal(counts, 2 * expected[:, buckets])
