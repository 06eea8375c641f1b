"""Helpers for building small test corpora. All texts and languages are synthetic."""

from itertools import accumulate
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from duebook.frames import create_empty_df

SYLLABLES = {
    "ka": ["ka", "ri", "to", "mu", "shi", "na", "yo", "ke", "ha", "zu", "mi", "wa"],
    "ol": [
        "ol",
        "bré",
        "eau",
        "ç",
        "ment",
        "ou",
        "vil",
        "que",
        "ée",
        "pl",
        "oir",
        "ax",
    ],
    "zh": ["жи", "ра", "ост", "ню", "вэ", "ль", "ка", "ще", "бы", "пр", "ую", "дё"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12345 !!! ???",
    "İstanbul ΣΊΣΥΦΟΣ Straße ǅ é é",
    "\x00\x01 \x01 \x1c\x85  ﻿",
    "😀 𝔘nicode 漢字かな",
    "it's <|endoftext|> we'll<|startoftext|><|endof",
]

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = (
    "row",
    "digest",
    "hash",
    "kept",
    "score",
    "group",
    "shard",
    "weight",
    "path",
    "toxic",
    "count",
    "a.b",
)


class SyntheticTextGenerator(Random):
    """Generates text in a synthetic language with Zipf-like word frequencies."""

    def __init__(self, seed: int = 0, lang: str = "ka"):
        super().__init__(lang)
        candidate_words = (
            "".join(self.choices(SYLLABLES[lang], k=min(1 + rank // 8, 4)))
            for rank in range(4000)
        )
        self.vocabulary = list(dict.fromkeys(candidate_words))
        self._weights = list(
            accumulate(1 / rank for rank in range(2, len(self.vocabulary) + 2))
        )
        self.seed(seed)

    def words(self, num_words: int) -> list[str]:
        return self.choices(self.vocabulary, cum_weights=self._weights, k=num_words)

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.sample(range(len(words)), num_edits):
            words[index] = self.choice(self.vocabulary)
        return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, langs: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. IDs count up from 0 unless `ids` is given."""
    if not texts:
        return create_empty_df(spark, "doc_id long, text string, lang string")
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or [None] * len(texts), pa.string()),
        **{name: pa.array([name] * len(texts)) for name in COLLIDING_COLUMN_NAMES},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_sorted_ids(df: DataFrame) -> list:
    """Collect the document IDs in ascending order, with nulls first."""
    return [
        row.doc_id
        for row in sorted(
            df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id)
        )
    ]
