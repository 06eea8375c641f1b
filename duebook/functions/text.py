"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    when,
)

from duebook.functions import ColumnOrName, as_column

_DIGEST_LENGTH = 64


def comparison_key(text: ColumnOrName) -> Column:
    """Return a compact key for full-string equality checks, hashing long strings to reduce shuffle size.

    Only strings shorter than a SHA-256 hex digest are left unhashed, so a raw value never collides with a digest.
    """
    text = as_column(text)
    return when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)


def distinct_words(text: ColumnOrName) -> Column:
    """Extract the distinct words from the full text, in any Unicode script."""
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
