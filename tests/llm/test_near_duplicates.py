"""Test near-duplicate detection against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from duebook.llm import minwise
from duebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SyntheticTextGenerator,
    documents,
    collect_sorted_ids,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_by_brute_force(texts: list) -> list[tuple]:
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged_labels = {labels[i], labels[j]}
            labels = [
                min(merged_labels) if label in merged_labels else label
                for label in labels
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    generator = SyntheticTextGenerator()
    original = generator.text(120)
    boilerplate = generator.text(40)
    long_text = generator.text(12_000)
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *["Few  words", "few\twords", "few words too"],
        *(generator.edited(original, generator.randrange(7)) for _ in range(90)),
        *(
            f"{boilerplate} {generator.text(generator.randrange(5, 60))}"
            for _ in range(60)
        ),
        # A transitive chain with disjoint endpoints, then pairs exactly at and just below the Jaccard threshold.
        *(" ".join(unique_words[start : start + 100]) for start in range(0, 150, 10)),
        *(
            " ".join(unique_words[start:stop])
            for start, stop in [(250, 294), (250, 284), (300, 345), (300, 334)]
        ),
        *[
            long_text,
            generator.edited(long_text, 40),
            " ".join(long_text.split()[:6000] + generator.words(6000)),
        ],
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize("leaf_size", [1024, 24])
def test_components_match_brute_force_for_small_and_dense_nodes(
    spark, texts, leaf_size
):
    assert to_sorted_tuples(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(leaf_size=leaf_size)
        )
    ) == cluster_by_brute_force(texts)


def test_deduplication_keeps_full_rows_with_min_id_per_component(spark):
    text = SyntheticTextGenerator().text(100)
    docs = documents(
        spark, [text, text, text + " more", text, None, None], ids=[3, 3, 8, None, 1, 2]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert (deduplicated_df.columns, collect_sorted_ids(deduplicated_df)) == (
        docs.columns,
        [None, 1, 2, 3, 3],
    )


def test_pairs_at_threshold_share_tree_path_and_pass_sketch_filter():
    shingle_hashes = np.random.default_rng(0).integers(
        2**63, size=(3000, 40), dtype=np.uint64
    )
    config = SimilarityConfig()
    full_sigs = minwise.compute_minhash_signatures(list(shingle_hashes))
    subset_sigs = minwise.compute_minhash_signatures(list(shingle_hashes[:, :30]))
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.75, abs=0.005)
    assert (full_sigs == subset_sigs).sum(axis=1).std() == pytest.approx(
        np.sqrt(minwise.NUM_HASHES * 0.75 * 0.25), rel=0.1
    )
    assert (full_sigs == subset_sigs)[:, : 2 * config.trees].any(axis=1).all()
    min_matches = minwise.min_matching_hashes(0.75, config.miss_chance)
    assert all(
        minwise.compare_sketches(
            minwise.build_sketches(np.stack(pair)), min_matches
        ).all()
        for pair in zip(full_sigs, subset_sigs)
    )
