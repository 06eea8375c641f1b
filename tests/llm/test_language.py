"""Test language identification against a reference implementation and on held-out texts."""

from collections import Counter

import pyarrow as pa
import pytest
import regex

from duebook.llm import language
from duebook.llm.arrays import tally
from duebook.llm.language import identify_languages, train_profiles
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    SyntheticTextGenerator,
    documents,
    collect_sorted_ids,
)


def build_ngram_profile(texts: list, size: int) -> dict[str, int]:
    lowercase_text = "".join(
        character.lower()[0] for character in " ".join(filter(None, texts))
    )
    words = [f" {word} " for word in regex.findall(r"[\pL\pM]+", lowercase_text)]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


def find_nearest_language(
    text: str | None, profiles: dict[str, dict], size: int
) -> tuple[str, float]:
    doc_profile = build_ngram_profile([text], 100)
    if not doc_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(ranks[ngram] - rank) if ngram in ranks else size
                for ngram, rank in doc_profile.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, pytest.approx(1 - distance / len(doc_profile) / size)


def test_predictions_match_out_of_place_distance_and_true_labels(spark):
    training = {
        lang: [SyntheticTextGenerator(1, lang).text(400)] * 2 + [None, ""]
        for lang in SYLLABLES
    }
    training["twin"] = training["ka"]
    langs = [lang for lang, texts in training.items() for _ in texts]
    profiles = train_profiles(
        documents(spark, [*sum(training.values(), []), "zzz"], langs=[*langs, None]),
        size=200,
    )

    held_out = [
        SyntheticTextGenerator(seed, lang).text(6)
        for lang in SYLLABLES
        for seed in range(2, 7)
    ]
    mixed_language_text = (
        SyntheticTextGenerator(2, "ka").text(2000)
        + " "
        + SyntheticTextGenerator(2, "ol").text(90_000)
    )
    texts = [*held_out, mixed_language_text, *EDGE_CASE_TEXTS]
    predictions = to_sorted_tuples(
        identify_languages(documents(spark, texts), profiles, document_grams=100)
    )

    reference_profiles = {
        lang: build_ngram_profile(texts, 200) for lang, texts in training.items()
    }
    assert predictions == [
        (doc_id, *find_nearest_language(text, reference_profiles, 200))
        for doc_id, text in enumerate(texts)
    ]
    assert [lang for _, lang, _ in predictions[:16]] == ["ka"] * 5 + ["ol"] * 5 + [
        "zh"
    ] * 5 + ["ol"]


def test_all_rows_are_undetermined_without_trained_languages(spark):
    docs = documents(spark, ["some words"] * 3, ids=[1, 1, None])
    assert to_sorted_tuples(identify_languages(docs, train_profiles(docs))) == [
        (None, "und", 0),
        (1, "und", 0),
        (1, "und", 0),
    ]


def test_profiles_and_scores_match_reference_for_duplicate_empty_and_edge_case_texts(
    spark,
):
    texts = ["a", "b a", None, "ab", "", "aaaa", "a.b,c", *EDGE_CASE_TEXTS, "z"] * 2
    docs = documents(
        spark, texts, ids=[*range(len(texts) // 2)] * 2, langs=["odd"] * len(texts)
    )
    profiles = train_profiles(
        docs.union(documents(spark, [None, "", "42"], langs=["letterless"] * 3)),
        size=200,
    )

    reference_profiles = {"odd": build_ngram_profile(texts, 200)}
    keys = [
        sum(ord(character) << 18 * (2 - i) for i, character in enumerate(ngram))
        for ngram in reference_profiles["odd"]
    ]
    assert {lang: ngrams.tolist() for lang, ngrams in profiles.grams.items()} == {
        "odd": keys
    }
    expected = [
        (doc_id, *find_nearest_language(texts[doc_id], reference_profiles, 200))
        for doc_id in collect_sorted_ids(docs)
    ]
    assert (
        to_sorted_tuples(identify_languages(docs, profiles, document_grams=100))
        == expected
    )


def test_ngram_counting_sorts_one_key_per_character(monkeypatch):
    keys_per_call = []

    def spy_tally(keys):
        keys_per_call.append(len(keys))
        return tally(keys)

    monkeypatch.setattr(language, "tally", spy_tally)
    text = SyntheticTextGenerator().text(2000)
    batch = pa.record_batch({"text": [text], "lang": ["ka"]})
    list(language._count_ngrams_by_language([batch]))
    language._build_document_profiles(batch["text"], 300)
    assert keys_per_call == pytest.approx([len(text)] * 2, rel=0.01)
