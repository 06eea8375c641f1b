"""Fixtures for the tokenizers in TOKENIZER_DIR and for checking a latent space's vocabulary coverage."""

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from duebook.llm import decontamination
from duebook.llm.encoding import get_tokenizer_path
from duebook.llm.latent_space import NUM_TERMS, singular_vectors, hash_words
from duebook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpus import SyntheticTextGenerator, documents


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(word_tokenizer, byte_tokenizer):
    """Return a function that computes reference token IDs by encoding a full text with `tokenizers`."""
    tokenizers = {
        path: Tokenizer.from_file(path) for path in (word_tokenizer, byte_tokenizer)
    }
    return (
        lambda path, text: tokenizers[path]
        .encode(text or "", add_special_tokens=False)
        .ids
    )


@pytest.fixture
def large_corpus(spark):
    """Return about 10 MB of documents and the word unique to each document."""
    generator = SyntheticTextGenerator()
    unique_words = [f"own{i}" for i in range(400)]
    return (
        documents(spark, [f"{generator.text(4000)} {word}" for word in unique_words]),
        unique_words,
    )


@pytest.fixture
def unfitted_words(monkeypatch):
    """Return a function that lists which of the given words have a zero vector in the fitted latent space.

    The test must fit exactly one space.
    """
    spaces = []

    def spy_singular_vectors(*args):
        spaces.append(singular_vectors(*args))
        return spaces[-1]

    def find_unfitted_words(words: list[str]) -> list[str]:
        (space,), (hashes, _) = spaces, hash_words(pa.array(words))
        return [
            word
            for word, term in zip(words, hashes % NUM_TERMS, strict=True)
            if not space[term].any()
        ]

    monkeypatch.setattr(decontamination, "singular_vectors", spy_singular_vectors)
    return find_unfitted_words
