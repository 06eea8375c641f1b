"""Test the corpus queries and pipeline on sample and empty tables."""

import zlib
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook import sql
from duebook.llm import queries
from duebook.llm.__main__ import main
from tests.comparison import assert_same_table, run_sql

SAMPLE_QUERIES = [
    corpus_pipeline.run,
    queries.document_quality,
    queries.near_duplicate_components,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.document_languages,
    queries.exact_duplicate_groups,
    queries.personal_data_spans,
    queries.stored_tokens,
]
ALL_QUERIES = [*SAMPLE_QUERIES, queries.packed_pieces, queries.token_counts]


@pytest.fixture(scope="module")
def data(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(data) -> pd.DataFrame:
    labelled_docs_sql = (
        "SELECT * FROM documents LEFT JOIN labels USING (doc_id) ORDER BY doc_id"
    )
    return run_sql(data, labelled_docs_sql).to_pandas().set_index("doc_id")


def run_queries(spark, query_fns: list, data_dir: str) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in query_fns
        }


@pytest.fixture(scope="module")
def on_sample(spark, data) -> dict:
    return run_queries(spark, SAMPLE_QUERIES, data)


@pytest.fixture(scope="module")
def result(on_sample):
    return (
        lambda query: on_sample[query]
        .result()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def on_empty(spark, data, tmp_path_factory) -> dict:
    data_dir = tmp_path_factory.mktemp("no-corpus")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_schema(f"{data}/{name}").empty_table(), data_dir / name)
    return run_queries(spark, ALL_QUERIES, str(data_dir))


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_returns_no_rows_for_empty_tables(on_empty, query):
    assert on_empty[query].result().num_rows == 0


@pytest.mark.parametrize("name", sql.load_statements("duebook.llm"))
def test_query_matches_sql(on_sample, data, name):
    assert_same_table(
        on_sample[getattr(queries, name)].result(),
        run_sql(data, sql.load_statement("duebook.llm", name)),
    )


def test_language_detection_accuracy_on_held_out_documents(result, docs):
    predictions = result(queries.document_languages)
    assert predictions.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in docs.index
    ]
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() >= 0.98


def test_toxicity_accuracy_and_recall_on_held_out_documents(result, docs):
    predictions = (
        result(queries.toxicity_scores).join(docs).query("held_out and toxic.notna()")
    )
    assert (predictions.predicted == predictions.toxic).mean() >= 0.93
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.6


def test_pii_counts_and_spans_are_consistent_with_text(result, docs):
    pii_df = result(queries.personal_data_spans)
    assert pii_df.n_email.tolist() == docs.text.str.count("@").tolist()
    assert set(pii_df.spans[~docs.text.str.contains("[0-9@]")]) == {""}


def test_quality_filter_agrees_with_labels(result, docs):
    is_kept = result(queries.document_quality).kept
    assert (
        is_kept[docs.quality == 1].mean() >= 0.99
        and is_kept[docs.quality == 0].mean() <= 0.1
    )
    assert is_kept[docs.quality.isna()].mean() == pytest.approx(
        docs.quality.mean(), abs=0.05
    )


def test_flags_exactly_the_documents_containing_benchmark_items(result, data):
    normalize_expr = r"trim(regexp_replace(lower({0}.text), '[^\pL\pN]+', ' ', 'g'))"
    contaminated_ids_sql = f"""WITH d AS MATERIALIZED (SELECT doc_id, {normalize_expr.format("documents")} AS words FROM documents)
        SELECT DISTINCT doc_id FROM d JOIN benchmark ON contains(words, {normalize_expr.format("benchmark")}) ORDER BY doc_id"""
    flagged_df = result(queries.benchmark_contamination).query("contaminated")
    assert (
        flagged_df.index.tolist()
        == run_sql(data, contaminated_ids_sql)["doc_id"].to_pylist()
        != []
    )


def test_stored_checksums_match_token_ids(result, docs, word_tokenizer, library_ids):
    for doc_id, checksum in result(queries.stored_tokens).ids_crc32[::50].items():
        ids = [*library_ids(word_tokenizer, docs.text[doc_id]), queries.STORE_END_ID]
        assert checksum == zlib.crc32(
            b"".join(token.to_bytes(4, "little") for token in ids)
        )


def test_pipeline_packs_documents_that_pass_all_stages(result):
    packed_lengths = result(corpus_pipeline.run).groupby("doc_id").length.sum()
    assert (
        packed_lengths == result(queries.stored_tokens).n_tokens[packed_lengths.index]
    ).all()
    passes_filters = (
        result(queries.document_quality).kept
        & ~result(queries.benchmark_contamination).contaminated
    )
    components = result(queries.near_duplicate_components).component_id
    assert passes_filters[packed_lengths.index].all()
    assert (
        result(queries.exact_duplicate_groups)
        .text_sha256[packed_lengths.index]
        .is_unique
    )
    assert set(components[packed_lengths.index]) >= set(
        components[passes_filters.groupby(components).transform("all")]
    )
    assert components[packed_lengths.index].is_unique


def test_decontamination_stage_fits_vector_space_on_all_input_documents(
    spark, data, large_corpus, unfitted_words
):
    docs, unique_words = large_corpus
    assert dict(corpus_pipeline.STAGES)["decontamination"](
        spark, docs, data
    ).count() == len(unique_words)
    assert unfitted_words(unique_words) == []


def test_cli_writes_query_results(spark, data, docs, tmp_path):
    main(["token_counts", "--data", data, "--output", f"{tmp_path}/counts"])
    counts = pd.read_parquet(tmp_path / "counts").set_index("doc_id")
    assert counts.n_bytes.to_dict() == docs.text.str.encode("utf-8").str.len().to_dict()
    assert (counts.over_limit == (counts.n_tokens > 512)).all()
