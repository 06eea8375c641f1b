"""Test token counting, sequence packing and the token store against the tokenizer library."""

from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from duebook.llm import encoding
from duebook.llm.packing import PackingConfig, first_fit, pack_pieces, pack_sequences
from duebook.llm.token_counts import count_tokens, scan_texts
from duebook.llm.token_store import StorageLayout, TokenStore
from duebook.llm.transducer import CountingTransducer
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SyntheticTextGenerator, documents

FRAGMENTS = [
    *"'''   \n\t\r\x1c\x85 　stredvlm09é漢😀́.!-<|>",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "aaaa",
]


def generate_fuzz_texts(count: int) -> list[str]:
    rng = Random(0)
    unicode_sample = "".join(
        map(chr, [*range(1, 0xD800, 211), *range(0xE000, 0x110000, 4099)])
    )
    return [
        unicode_sample,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(count)),
    ]


@pytest.mark.parametrize("width", [1, 5, 128])
def test_transducer_counts_match_library_regardless_of_chunk_boundaries(
    byte_tokenizer, library_ids, width
):
    runs = [unit * 700 for unit in ("a", "-", " ", "\n", "ab", "0", "=-=")]
    texts = [*generate_fuzz_texts(1500), *runs, *(f"x{run}y" for run in runs)]
    counts = scan_texts(
        CountingTransducer(Path(byte_tokenizer).read_text(encoding="utf-8")),
        pa.array(texts),
        width,
    )
    assert counts.tolist() == [len(library_ids(byte_tokenizer, text)) for text in texts]


def test_count_tokens_counts_every_row_without_truncation(
    spark, byte_tokenizer, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "same",
        SyntheticTextGenerator().text(40_000),
        "z" * 100_000,
    ]
    counts = count_tokens(
        documents(spark, texts, ids=[None] * len(texts)), byte_tokenizer
    ).collect()
    assert counts == [
        (None, len((text or "").encode()), len(library_ids(byte_tokenizer, text)))
        for text in texts
    ]


def test_count_tokens_rejects_unsupported_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer)


def test_cached_word_encoding_matches_full_text_encoding(
    spark, word_tokenizer, byte_tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(encoding, "_MAX_REMEMBERED_BYTES", 5000)
    texts = [*generate_fuzz_texts(600), *filter(None, EDGE_CASE_TEXTS)]
    for path in (word_tokenizer, byte_tokenizer):
        encoder = encoding.Encoding.load(spark, path, end_id=70_000)
        for batch in (texts[:400], texts[200:], [""]):
            ids, offsets = encoder.encode(pa.array(batch))
            expected = [[*library_ids(path, text), 70_000] for text in batch]
            assert [
                text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
            ] == expected


def test_tournament_tree_first_fit_matches_linear_scan():
    sizes = Random(0).choices(range(1, 51), k=300)
    bin_loads = [0] * 300
    expected = []
    for size in sizes:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + size <= 50)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    assert list(zip(*first_fit(sizes, 50))) == expected


def test_packing_places_each_token_once_with_little_padding(
    spark, word_tokenizer, library_ids
):
    generator = SyntheticTextGenerator()
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        generator.text(5000),
        *(generator.text(generator.randrange(30)) for _ in range(600)),
    ]
    docs = documents(spark, texts)
    config = PackingConfig(word_tokenizer, 1, sequence_length=64, group_bytes=40_000)
    pieces = pack_pieces(docs, config).collect()

    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            tokens_by_doc[piece.doc_id]
        ) and 4 * piece.length == len(piece.ids)
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(tokens_by_sequence[piece.sequence_id]),
            len(tokens_by_doc[piece.doc_id]),
        )
        tokens_by_sequence[piece.sequence_id] += np.frombuffer(
            piece.ids, "<u4"
        ).tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(word_tokenizer, text), 1]
        for doc_id, text in enumerate(texts)
    }
    lengths = list(map(len, tokens_by_sequence.values()))
    assert max(lengths) == 64 and np.mean(lengths) > 0.98 * 64

    sequences = {
        row.sequence_id: row.input_ids
        for row in pack_sequences(docs, config, pad_id=7).collect()
    }
    assert sequences == {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in tokens_by_sequence.items()
    }


def test_packing_includes_duplicate_rows_and_null_ids(spark, word_tokenizer):
    pieces = pack_pieces(
        documents(spark, ["a", "a", None], [5, 5, None]),
        PackingConfig(word_tokenizer, 1),
    )
    assert to_sorted_tuples(pieces.drop("ids")) == [
        (None, 0, 1, 1, 0, 4),
        (5, 0, 2, 2, 0, 0),
        (5, 0, 2, 2, 0, 2),
    ]


@pytest.mark.parametrize(
    ("kind", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_store_round_trips_documents_and_token_ranges(
    spark, many_partitions, word_tokenizer, library_ids, tmp_path, kind, stored_as
):
    generator = SyntheticTextGenerator()
    texts = [
        "no id",
        "same",
        "same",
        *EDGE_CASE_TEXTS,
        generator.text(20_000),
        *(generator.text(60) for _ in range(200)),
    ]
    ids = [None, -4, -4, *range(len(texts) - 3)]
    store = TokenStore(spark, str(tmp_path))
    store.write(
        documents(spark, texts[::-1], ids[::-1]),
        word_tokenizer,
        2,
        StorageLayout(kind, page_documents=16),
    )

    encoded = [[*library_ids(word_tokenizer, text), 2] for text in texts]
    offsets = list(accumulate(map(len, encoded), initial=0))
    assert to_sorted_tuples(store.documents()) == list(
        zip(ids, offsets, map(len, encoded), encoded)
    )
    for start, stop in [
        (1, 2),
        (offsets[20], offsets[150] + 3),
        (offsets[-1], offsets[-1] + 5),
    ]:
        rows = sorted(
            store.token_range(start, stop).collect(), key=lambda row: row.start
        )
        assert [token for row in rows for token in row.ids] == sum(encoded, [])[
            start:stop
        ]

    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert (
        len(files) > 1
        and sum((pq.read_table(file)["doc_id"].to_pylist() for file in files), [])
        == ids
    )
    column = pq.ParquetFile(files[-1]).metadata.row_group(0).column(3)
    assert (
        stored_as in column.encodings
        and column.has_column_index
        and column.has_offset_index
    )
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, ["other"]), word_tokenizer, 2)
