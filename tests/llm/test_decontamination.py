"""Test the latent space against an exact decomposition, and leak detection on injected benchmark items."""

from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from duebook.frames import create_df_from_tuples
from duebook.llm import latent_space
from duebook.llm.batches import select_texts
from duebook.llm.decontamination import (
    SearchConfig,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from duebook.llm.latent_space import (
    NUM_TERMS,
    Passages,
    compute_idf,
    pack_terms,
    singular_vectors,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticTextGenerator,
    documents,
    collect_sorted_ids,
)


def test_lcs_length_matches_dynamic_programming():
    rng = Random(0)
    for _ in range(100):
        left, right = (rng.choices(range(5), k=rng.randrange(90)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row = row.copy()
            for j, right_word in enumerate(right):
                row[j + 1] = (
                    prev_row[j] + 1
                    if left_word == right_word
                    else max(row[j], prev_row[j + 1])
                )
        assert lcs_length(left, right) == row[-1]


def test_randomized_svd_approximates_exact_decomposition(spark):
    generator = SyntheticTextGenerator()
    topics = [generator.text(30) for _ in range(6)]
    texts = [generator.edited(topic, 6) for topic in topics * 20]
    texts_df = select_texts(documents(spark, texts), lit(1.0).alias("weight"))
    idf = compute_idf(texts_df, 32)
    space = singular_vectors(texts_df, idf, 32, dimensions=6)

    counts = np.array(
        [
            np.bincount(terms, minlength=NUM_TERMS + 1)
            for terms in Passages.of(pa.array(texts), 32).terms()
        ]
    )
    assert np.allclose(
        idf[:NUM_TERMS],
        np.log((len(texts) + 2) / ((counts[:, :NUM_TERMS] > 0).sum(axis=0) + 1)),
    )
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    assert np.allclose(space.T @ space, np.eye(6), atol=1e-4)
    assert ((matrix @ space) ** 2).sum() > 0.98 * np.linalg.eigvalsh(matrix @ matrix.T)[
        -6:
    ].sum()


def test_distributed_gram_product_matches_dense_product(spark, monkeypatch):
    monkeypatch.setattr(latent_space, "_PRODUCTS_AT_ONCE", 2)
    generator = SyntheticTextGenerator()
    texts = [
        *(generator.text(num_words) for num_words in (1, 16, 17, 32, 33, 500, 140_000)),
        "",
        "?!",
        "ka " * 90,
    ]
    weights = np.arange(1.0, len(texts) + 1)
    texts_df = create_df_from_tuples(
        spark, list(zip(texts, weights.tolist())), "text string, weight double"
    ).repartition(5)
    idf = compute_idf(texts_df, 32)
    basis = np.random.default_rng(0).standard_normal((NUM_TERMS + 1, 3), np.float32)

    passages = Passages.of(pa.array(texts), 32)
    unique_terms, term_indices = np.unique(passages.terms(), return_inverse=True)
    matrix = np.array(
        [
            np.bincount(terms, minlength=len(unique_terms)) * idf[unique_terms]
            for terms in term_indices
        ]
    )
    matrix *= np.sqrt(weights[passages.rows] / (matrix**2).sum(axis=1))[:, None]
    expected = np.zeros(basis.shape)
    expected[unique_terms] = matrix.T @ (matrix @ basis[unique_terms])
    product = latent_space._gram_product(
        pack_terms(texts_df, 32), idf, 32, basis * idf[:, None]
    )
    assert np.allclose(product, expected, 1e-4, 1e-3)


def test_latent_space_is_fitted_on_every_document_of_large_corpus(
    spark, large_corpus, unfitted_words
):
    docs, unique_words = large_corpus
    find_leaks(
        docs,
        create_df_from_tuples(
            spark,
            [(7, SyntheticTextGenerator(1).text(30))],
            "item_id long, text string",
        ),
    )
    assert unfitted_words(unique_words) == []


def test_finds_copies_and_paraphrases_without_false_positives(spark):
    generator = SyntheticTextGenerator()
    items = [
        (item_id, generator.text(generator.randrange(15, 70)), f"answer {item_id}")
        for item_id in range(300)
    ]
    _, question, answer = items[0] = (
        0,
        " ".join(generator.sample(generator.vocabulary, 40)),
        "forty two",
    )

    def pad_with_filler(passage: str, prefix_words: int) -> str:
        return f"{generator.text(prefix_words)} {passage} {generator.text(50)}"

    paraphrase = " ".join(
        word if i % 5 < 3 else "else" for i, word in enumerate(question.split())
    )
    contaminated = [
        (item_id, pad_with_filler(text, generator.randrange(64)))
        for item_id, text, _ in items
    ]
    contaminated += [
        (0, pad_with_filler("“" + "”, ".join(question.upper().split()), 7)),
        (0, pad_with_filler(generator.edited(question, 8), 21)),
        (0, pad_with_filler(f"{paraphrase} {answer}", 32)),
        (0, pad_with_filler(question, 100_000)),
    ]
    clean = [
        pad_with_filler(paraphrase, 32),
        pad_with_filler(answer, 9),
        *(generator.text(400) for _ in range(100)),
        *EDGE_CASE_TEXTS,
    ]
    edge_case_items = [
        (None, None, None),
        (400, "", None),
        (401, "one", None),
        items[1],
    ]
    benchmark_df = create_df_from_tuples(
        spark, items + edge_case_items, "item_id long, text string, answer string"
    )

    leaks_df = find_leaks(
        documents(spark, [text for _, text in contaminated] + clean),
        benchmark_df,
        SearchConfig(block_bytes=50_000),
    )
    actual = sorted((leak.doc_id, leak.item_id) for leak in leaks_df.collect())
    single_word_leaks = [
        (len(contaminated) + clean.index(text), 401) for text in ("one", "ONE")
    ]
    assert (
        actual
        == [(doc_id, item_id) for doc_id, (item_id, _) in enumerate(contaminated)]
        + single_word_leaks
    )


def test_finds_every_verbatim_copy_in_full_block(spark):
    generator = SyntheticTextGenerator()
    items = [
        (item_id, generator.text((8, 15, 20)[item_id % 3])) for item_id in range(2400)
    ]
    assert (
        0.9 * SearchConfig.block_bytes
        < sum(len(text) for _, text in items)
        <= SearchConfig.block_bytes
    )
    docs = documents(
        spark,
        [
            f"{generator.text(generator.randrange(64))} {text} {generator.text(50)}"
            for _, text in items
        ],
    )
    leaks_df = find_leaks(
        docs, create_df_from_tuples(spark, items, "item_id long, text string")
    )
    assert leaks_df.filter("doc_id = item_id AND overlap = 1").count() == len(items)


def test_short_items_require_exact_match_and_nearby_answer(spark):
    # The questions and answers are synthetic.
    items = [
        (1, "Capital of Zorbia?", "Port Quill"),
        (2, "Name three moons", None),
        (3, "佐比亚的首都在哪里", "羽港"),
    ]
    filler = SyntheticTextGenerator().text(60)
    texts = [
        f"{filler} CAPITAL of zorbia: it is Port Quill. {filler}",
        f"{filler} name three moons",
        "有人问佐比亚的首都在哪里答案是羽港啊",
        f"Capital of Zorbia? {filler} Port Quill",
        "Capital of Zorbian Port Quill, name three",
        "moons, 佐比亚的首都在哪儿羽港",
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = create_df_from_tuples(
        spark, [*items, (4, "?!", None)], "item_id long, text string, answer string"
    )
    leaks = find_leaks(documents(spark, texts), benchmark_df).collect()
    assert sorted((leak.doc_id, leak.item_id) for leak in leaks) == [
        (0, 1),
        (1, 2),
        (2, 3),
    ]


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    item_text = SyntheticTextGenerator(1).text(30)
    clean_text = SyntheticTextGenerator(2).text(30)
    docs = documents(
        spark,
        [item_text, item_text, clean_text, clean_text, None],
        ids=[1, 1, 2, 2, None],
    )
    clean_df = drop_contaminated(
        docs,
        create_df_from_tuples(spark, [(7, item_text)], "item_id long, text string"),
    )
    assert (clean_df.columns, collect_sorted_ids(clean_df)) == (
        docs.columns,
        [None, 2, 2],
    )
