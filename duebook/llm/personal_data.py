"""Detect and redact PII with a skip-chain conditional random field (CRF).

The model follows Sutton and McCallum, "Collective segmentation and labeling of distant entities in
information extraction" (2004). Tokens in a validated pattern match are observed, and the CRF labels
the rest. Skip edges propagate labels to distant mentions that the patterns miss: a phone number
without its country code, the last digits of a card, or a surname without its title.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from duebook.llm.batches import Columns, map_texts, select_texts
from duebook.llm.crf import UNLABELED, Field
from duebook.llm.descent import minimize
from duebook.llm.mention_graph import (
    CHAIN,
    EDGE_KINDS,
    FEATURE_COUNT,
    SAME,
    SIMILAR,
    MentionGraph,
    feature_number,
)
from duebook.llm.personal_patterns import KINDS, NAME_CUE, PATTERN_KINDS

_NON_PII_LABEL = len(KINDS)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, by_pattern: boolean, confidence: double>>"

# Strength of the L2 regularization toward the prior weights.
_PRIOR_STRENGTH = 2.0


class Span(NamedTuple):
    """A PII span covering the code point range [start, end)."""

    kind: str
    start: int
    end: int
    by_pattern: bool
    confidence: float


def train_tagger(
    docs: DataFrame, sample_size: int = 2000, max_doc_bytes: int = 20_000
) -> Field:
    """Train the CRF on an unlabeled corpus, using pattern matches and their repeat mentions as weak labels.

    Samples up to `sample_size` documents by hash from those that contain a digit or an at sign and are
    no larger than `max_doc_bytes`. If there are none, the CRF keeps its prior weights.
    """
    eligible_df = select_texts(docs).filter(
        (octet_length("text") <= max_doc_bytes) & col("text").rlike("[0-9@]")
    )
    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(eligible_df.count(), 1)))
    sample_df = (
        eligible_df.filter(hash_bucket < sample_size)
        .orderBy(hash_bucket, "text")
        .limit(sample_size)
    )
    return fit_crf([row.text for row in sample_df.collect()])


def find_personal_data(docs: DataFrame, tagger: Field) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each input row, sorted by start and then by kind.

    Each span has a `kind` (email, ip, card, phone or name), `start` and `end` code point offsets,
    `by_pattern` and `confidence`. Every valid pattern match produces a span, even if it overlaps one of
    another kind. Empty texts have no spans.
    """

    def tag_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], tag_texts(tagger, batch["text"])

    return map_texts(
        select_texts(docs), tag_batch, f"doc_id long, spans {_SPANS_SCHEMA}"
    )


def redact_personal_data(docs: DataFrame, tagger: Field) -> DataFrame:
    """Return `doc_id` and `text` for each input row, replacing PII spans with placeholders such as `[EMAIL]`."""

    def redact_batch(batch: pa.RecordBatch) -> Columns:
        tagged_texts = zip(batch["text"].to_pylist(), tag_texts(tagger, batch["text"]))
        return batch["doc_id"], [
            "".join(_redact_spans(text, spans)) for text, spans in tagged_texts
        ]

    return map_texts(select_texts(docs), redact_batch, "doc_id long, text string")


def fit_crf(texts: Sequence[str]) -> Field:
    """Fit the CRF by maximizing label likelihood. Each step masks half of the matches for the model to predict."""
    mentions = MentionGraph(texts)
    prior = _build_prior()
    graph = mentions.as_graph()
    observed = _observed_labels(mentions)
    weak_labels = [
        KINDS.index(token.echoes.kind) if token.echoes else _NON_PII_LABEL
        for token in mentions.tokens
    ]
    labels = np.where(observed == UNLABELED, np.array(weak_labels, np.int64), observed)
    run_ids = (
        np.cumsum(
            [not token.follows_neighbour for token in mentions.tokens], dtype=np.int64
        )
        - 1
    )
    rng = np.random.default_rng(0)
    prior_weights = prior.as_vector()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        masked = np.where(rng.random(len(run_ids))[run_ids] < 0.5, observed, UNLABELED)
        return prior.with_vector(weights).gradient(
            graph, masked, labels
        ) + _PRIOR_STRENGTH * (weights - prior_weights)

    return prior.with_vector(
        minimize(compute_gradient, prior_weights, steps=40, rate=0.2)
    )


def tag_texts(tagger: Field, texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans in each text."""
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, f"[0-9@]|{NAME_CUE}").to_numpy(
            zero_copy_only=False
        )
    )
    mentions = MentionGraph(texts.take(candidate_rows).to_pylist())
    spans = [[] for _ in range(len(texts))]
    for row, span in _infer_spans(tagger, mentions):
        spans[candidate_rows[row]].append(span)
    for row, matches in zip(candidate_rows, mentions.matches):
        spans[row] += [
            Span(kind, start, end, kind in PATTERN_KINDS, 1.0)
            for kind, start, end, _ in matches
        ]
        spans[row].sort(key=lambda span: (span.start, KINDS.index(span.kind)))
    return spans


def _build_prior() -> Field:
    """Build a prior that favors non-PII, especially on failed validation, and equal labels for linked tokens."""
    num_labels = len(KINDS) + 1
    crf = Field(
        np.zeros((FEATURE_COUNT, num_labels)),
        np.zeros((len(EDGE_KINDS), num_labels, num_labels)),
    )
    crf.feature_weights[
        [feature_number("bias"), feature_number("fails its check")], _NON_PII_LABEL
    ] = (4.0, 6.0)
    for edge_kind, agreement_weight in {CHAIN: 1.0, SAME: 12.0, SIMILAR: 7.0}.items():
        np.fill_diagonal(crf.edge_weights[edge_kind], agreement_weight)
    return crf


def _observed_labels(mentions: MentionGraph) -> np.ndarray:
    labels = [
        KINDS.index(token.match.kind) if token.is_matched else UNLABELED
        for token in mentions.tokens
    ]
    return np.array(labels, np.int64)


def _infer_spans(tagger: Field, mentions: MentionGraph) -> list[tuple[int, Span]]:
    """Return (row, span) for each run of adjacent unmatched tokens sharing a PII label with probability > 0.5."""
    marginals = tagger.marginals(mentions.as_graph(), _observed_labels(mentions))[
        :, :_NON_PII_LABEL
    ]
    spans, previous = [], None
    for node, label in np.argwhere(marginals > 0.5).tolist():
        token = mentions.tokens[node]
        if token.is_matched:
            continue
        span = Span(
            KINDS[label], token.start, token.end, False, float(marginals[node, label])
        )
        if token.follows_neighbour and previous == (node - 1, label):
            _, previous_span = spans.pop()
            span = span._replace(
                start=previous_span.start,
                confidence=min(previous_span.confidence, span.confidence),
            )
        spans.append((token.row, span))
        previous = node, label
    return spans


def _redact_spans(text: str, spans: Sequence[Span]) -> Iterator[str]:
    position = 0
    for span in spans:
        if span.start >= position:
            yield f"{text[position : span.start]}[{span.kind.upper()}]"
        position = max(position, span.end)
    yield text[position:]
