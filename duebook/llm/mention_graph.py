"""Build a skip-chain graph over the document tokens that are candidates for personal data (PII).

Candidates are tokens containing a digit or an at sign, tokens within a pattern match, and capitalized
or compound words similar to a matched token. All other tokens are treated as non-PII, so they get no
node and only provide context for their neighbours.
"""

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from duebook.llm.crf import Graph
from duebook.llm.personal_patterns import Match, extract_digits, find_matches

# Edges connect adjacent tokens, equal tokens, and tokens sharing their last four digits or part of an email address.
EDGE_KINDS = CHAIN, SAME, SIMILAR = range(3)

FEATURE_COUNT = 1 << 14

_FEATURES_PER_TOKEN = 7
_TOKEN_PATTERN = re.compile(r"\w+(?:[.@%+-]\w+)*")
_DIGIT_OR_AT_PATTERN = re.compile("[0-9@]")
_NUMBER_PATTERN = re.compile("[0-9-]+")
_SHORT_GAP_PATTERN = re.compile(r"[ ().+-]{1,2}")


@dataclass
class Token:
    """A graph node. `match` is the match covering it, preferring valid ones; `echoes` is a similar token's match."""

    row: int
    start: int
    end: int
    match: Match | None
    echoes: Match | None = None
    follows_neighbour: bool = False

    @property
    def is_matched(self) -> bool:
        """Whether the token is covered by a valid match, so its label is known."""
        return self.match is not None and self.match.valid


def feature_number(feature: str) -> int:
    """Hash a feature to its row index in the weight matrix."""
    return zlib.crc32(feature.encode()) % FEATURE_COUNT


class MentionGraph:
    """Candidate tokens and their edges for a batch of texts, along with each text's valid matches."""

    def __init__(self, texts: Iterable[str]) -> None:
        self.tokens: list[Token] = []
        self.matches: list[list[Match]] = []
        self._features: list[int] = []
        self._edges: list[list[tuple[int, int]]] = [[] for _ in EDGE_KINDS]
        for row, text in enumerate(texts):
            self._add_text(row, text)

    def as_graph(self) -> Graph:
        """Convert to the `Graph` input of the conditional random field (CRF)."""
        features = np.array(self._features, np.int64).reshape(-1, _FEATURES_PER_TOKEN)
        return Graph(
            features,
            [np.array(edges, np.int64).reshape(-1, 2) for edges in self._edges],
        )

    def _add_text(self, row: int, text: str) -> None:
        matches = list(find_matches(text))
        self.matches.append([match for match in matches if match.valid])
        raw_tokens = list(_TOKEN_PATTERN.finditer(text))
        words = [token[0] for token in raw_tokens]
        match_by_pos = {}
        for match in sorted(
            matches, key=lambda match: (match.valid, match.end - match.start)
        ):
            first_pos = bisect_right(raw_tokens, match.start, key=re.Match.end)
            match_by_pos |= dict.fromkeys(
                range(
                    first_pos, bisect_left(raw_tokens, match.end, key=re.Match.start)
                ),
                match,
            )
        matched_keys = {
            key
            for pos, match in match_by_pos.items()
            if match.valid
            for key in _keys(words[pos])
        }

        nodes_by_key, prev_token = defaultdict(list), None
        for pos, word in enumerate(words):
            is_similar = (
                matched_keys
                and word.casefold() in matched_keys
                and not (word.isalpha() and word.islower())
            )
            if not (
                pos in match_by_pos
                or is_similar
                or not word.isalpha()
                and _DIGIT_OR_AT_PATTERN.search(word)
            ):
                continue
            node, token = len(self.tokens), Token(
                row, *raw_tokens[pos].span(), match_by_pos.get(pos)
            )
            if prev_token and _SHORT_GAP_PATTERN.fullmatch(
                text, prev_token.end, token.start
            ):
                token.follows_neighbour = True
                self._edges[CHAIN].append((node - 1, node))
            for key in _keys(word):
                nodes_by_key[key].append(node)
            self.tokens.append(prev_token := token)
            self._features += map(feature_number, _features(text, token, words, pos))
        self._add_skip_edges(text, nodes_by_key.values())

    def _add_skip_edges(self, text: str, groups: Iterable[list[int]]) -> None:
        """Connect each token to the next and the first matched token in its group, keeping the edge count linear."""
        pairs = set()
        for nodes in groups:
            pairs.update(pairwise(nodes))
            anchor = next(
                (node for node in nodes if self.tokens[node].is_matched), None
            )
            for node in nodes if anchor is not None else ():
                self.tokens[node].echoes = self.tokens[anchor].match
                if node != anchor:
                    pairs.add((min(anchor, node), max(anchor, node)))
        for pair in sorted(pairs):
            normalized_words = {
                _normalize_word(text[self.tokens[node].start : self.tokens[node].end])
                for node in pair
            }
            self._edges[SAME if len(normalized_words) == 1 else SIMILAR].append(pair)


def _normalize_word(word: str) -> str:
    return word.casefold().replace("-", "")


def _keys(word: str) -> set[str]:
    """Return the blocking keys used to group similar tokens. Very short tokens get none, as they recur by chance."""
    if _NUMBER_PATTERN.fullmatch(word):
        digits = extract_digits(word)
        return {digits[-4:]} if len(digits) >= 4 else set()
    local_part, at_sign, _ = word.casefold().partition("@")
    name_parts = [part for part in re.split(r"[._]", local_part) if part.isalpha()]
    keys = {
        word.casefold(),
        local_part,
        *(name_parts if at_sign and len(name_parts) > 1 else ()),
    }
    return {key for key in keys if len(key) >= 3}


def _features(text: str, token: Token, words: list[str], pos: int) -> Iterator[str]:
    prev_word = words[pos - 1] if pos else ""
    next_word = words[pos + 1] if pos + 1 < len(words) else ""
    shape = _word_shape(words[pos])
    yield "bias"
    yield f"shape={shape}"
    yield f"shapes={_word_shape(prev_word)} {shape}"
    yield f"next shapes={shape} {_word_shape(next_word)}"
    yield f"between={text[max(token.start - 1, 0) : token.start]}{shape}{text[token.end : token.end + 1]}"
    yield f"after word={prev_word.casefold()}"
    yield (
        "fails its check" if token.match and not token.match.valid else "fails no check"
    )


def _word_shape(word: str) -> str:
    """Replace each run of letters with `a` (`A` if capitalized) and each run of digits with its length."""

    def encode_run(run: re.Match) -> str:
        return (
            str(len(run[0]))
            if run[0].isdigit()
            else "A" if run[0][0].isupper() else "a"
        )

    return re.sub(r"\d+|[^\W\d_]+", encode_run, word)
