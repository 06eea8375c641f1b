"""Test the PII patterns, CRF and tagger. All names, addresses and numbers are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.crf import UNLABELED, Field, Graph
from duebook.llm.personal_data import (
    find_personal_data,
    fit_crf,
    redact_personal_data,
    tag_texts,
    train_tagger,
)
from duebook.llm.personal_patterns import find_matches
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, SyntheticTextGenerator, documents

CARD_NUMBER = "4111111111111111"
FRAGMENTS = [
    *"a@.+- ()é0",
    "1.2",
    ".25",
    "256",
    "007",
    "b.c",
    "+1 555",
    "5550123",
    CARD_NUMBER,
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_terms = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        14 <= len(luhn_terms) <= 19 and sum(extract_digits(str(luhn_terms))) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24))
def test_find_matches_agrees_with_reference_patterns(parts):
    text = "".join(parts)
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [match[:3] for match in find_matches(text) if match.valid] == expected


def enumerate_labelling_probabilities(
    crf: Field, graph: Graph, observed: np.ndarray
) -> dict[tuple, float]:
    """Return the exact probability of every labelling consistent with the observed labels."""
    weights = {}
    for labels in product(
        *[range(3) if label == UNLABELED else [label] for label in observed]
    ):
        score = sum(
            crf.feature_weights[features, label].sum()
            for features, label in zip(graph.features, labels)
        )
        for edge_type, edges in enumerate(graph.edges):
            score += sum(
                crf.edge_weights[edge_type, labels[src], labels[dst]]
                for src, dst in edges
            )
        weights[labels] = np.exp(score)
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


@pytest.mark.parametrize(
    ("skips", "tolerance"), [([(1, 4)], 1e-3), ([(1, 4), (0, 3)], 0.03)]
)
def test_marginals_and_gradients_are_exact_on_tree_and_approximate_on_cyclic_graph(
    skips, tolerance
):
    rng = np.random.default_rng(0)
    crf = Field(rng.normal(size=(4, 3)), rng.normal(size=(2, 3, 3)) * 0.7)
    graph = Graph(
        rng.integers(4, size=(5, 2)),
        [np.array([(0, 1), (1, 2), (3, 4)]), np.array(skips)],
    )
    observed = np.array([UNLABELED, UNLABELED, 2, UNLABELED, UNLABELED])
    labels = (0, 1, 2, 1, 0)
    probs = enumerate_labelling_probabilities(crf, graph, observed)
    marginals = sum(
        prob * np.eye(3)[list(labelling)] for labelling, prob in probs.items()
    )
    assert crf.marginals(graph, observed) == pytest.approx(marginals, abs=tolerance)

    perturbed_crfs = [
        crf.with_vector(weights)
        for weights in crf.as_vector() + 1e-6 * np.eye(len(crf.as_vector()))
    ]
    numerical_gradient = [
        np.log(
            probs[labels]
            / enumerate_labelling_probabilities(perturbed, graph, observed)[labels]
        )
        / 1e-6
        for perturbed in perturbed_crfs
    ]
    assert crf.gradient(graph, observed, np.array(labels)) == pytest.approx(
        numerical_gradient, abs=3 * tolerance
    )


@pytest.fixture(scope="module")
def tagger() -> Field:
    generator = SyntheticTextGenerator()

    def random_int(num_digits: int) -> int:
        return generator.randrange(10 ** (num_digits - 1), 10**num_digits)

    def random_mention() -> str:
        phone = f"+1 ({random_int(3)}) 555-{random_int(4)}"
        email = f"{generator.text(1)}.{random_int(2)}@mail.example"
        return generator.choice(
            [
                phone,
                email,
                f"10.{random_int(2)}.0.{random_int(2)}",
                CARD_NUMBER,
                f"in {random_int(4)}",
                "version 2.0",
            ]
        )

    return fit_crf(
        [
            f"{generator.text(9)} {random_mention()} {generator.text(9)}"
            for _ in range(300)
        ]
    )


@pytest.mark.parametrize(
    ("evidence", "later", "added"),
    [
        (
            "Call +1 (202) 555-0173.",
            "Again: 2025550173, please.",
            [("phone", "2025550173")],
        ),
        (
            "Paid by 4012 8888 8888 1881.",
            "The card ending in 1881 is blocked.",
            [("card", "1881")],
        ),
        (
            "Ask Dr. Ilse Brandvold.",
            "Yesterday Brandvold agreed.",
            [("name", "Brandvold")],
        ),
        (
            "Write to ibrand77@mail.example.",
            "The login is ibrand77 too.",
            [("email", "ibrand77")],
        ),
    ],
)
def test_distant_mention_is_tagged_only_with_evidence_in_same_text(
    tagger, evidence, later, added
):
    text = f"{evidence} {SyntheticTextGenerator().text(500)} {later}"
    spans_with_evidence, _, spans_without_evidence = tag_texts(
        tagger, pa.array([text, evidence, later])
    )
    assert [
        (span.kind, text[span.start : span.end]) for span in spans_with_evidence[1:]
    ] == added
    assert spans_without_evidence == []


def test_learned_format_is_tagged_without_pattern_match(tagger):
    [[span]] = tag_texts(tagger, pa.array(["ring (303) 555-0119 today"]))
    assert (span.kind, span.end, span.by_pattern) == ("phone", 19, False)


def test_ordinary_numbers_and_invalid_matches_are_not_tagged(tagger):
    texts = [
        "in 1999 and in 1999, " * 30,
        "version 3.1",
        "order 4111111111111112",
        "build 300.1.2.3",
        "Dr. who",
    ]
    assert tag_texts(tagger, pa.array(texts)) == [[]] * len(texts)


def test_spans_at_end_of_long_text_use_code_point_offsets_and_are_redacted(spark):
    filler = "😀" + "a" * 600_000 + " " + "7" * 5000
    texts = [
        f"{filler} x@1.2.3.4 or {CARD_NUMBER}",
        *EDGE_CASE_TEXTS,
        "a@b.example",
        "a@b.example",
    ]
    docs = documents(spark, texts, ids=[*range(len(texts) - 2), None, None])
    tagger = train_tagger(docs)
    spans = [
        [tuple(span)[:4] for span in row.spans]
        for row in find_personal_data(docs, tagger).collect()
    ]
    offset = len(filler) + 1
    assert spans[0] == [
        ("email", offset, offset + 9, True),
        ("ip", offset + 2, offset + 9, True),
        ("card", offset + 13, offset + 29, True),
    ]
    assert spans[1:] == [[]] * len(EDGE_CASE_TEXTS) + [[("email", 0, 11, True)]] * 2

    redacted = [
        text for _, text in to_sorted_tuples(redact_personal_data(docs, tagger))
    ]
    assert redacted == ["[EMAIL]"] * 2 + [
        f"{filler} [EMAIL] or [CARD]",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
