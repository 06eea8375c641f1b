"""Parse API responses into pages and records.

A response is usable if its status is 200 and its body is a single complete JSON object with a `results`
array. Other responses are never treated as empty pages, since an empty extract empties the task table.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from duebook.operators.ranking import latest_per_key

# A record schema that reads no real fields, for when records only need to be counted.
PLACEHOLDER_RECORD_SCHEMA = StructType([StructField("_", StringType())])

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Randomized so that it cannot collide with a field name in a response body.
_SENTINEL = f"mark_{secrets.token_hex(12)}"


def _parse_strict_json(text: Column, schema: StructType) -> Column:
    """Parse text into a struct, returning null unless the entire text is one JSON object matching the schema."""
    # Spark ignores content after the first value. To detect it, wrap the text in an array where a sentinel must come next.
    element_schema = StructType([*schema, StructField(_SENTINEL, BooleanType())])
    wrapper_schema = (
        StructType()
        .add(_SENTINEL, ArrayType(element_schema))
        .add("error", StringType())
    )
    wrapped_text = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(wrapped_text, wrapper_schema, _STRICT_JSON_OPTIONS)

    def unwrap(wrapped: Column) -> Column:
        is_valid = get(wrapped[_SENTINEL], 1)[_SENTINEL] & wrapped["error"].isNull()
        return when(is_valid, get(wrapped[_SENTINEL], 0).dropFields(_SENTINEL))

    # Passing the value through `transform` parses the JSON once, rather than once per field access.
    return get(transform(array(parsed), unwrap), 0)


def with_page(responses: DataFrame, record_schema: DataType) -> DataFrame:
    """Add `page`, a struct of `count`, `next` and `results`, which is null for an unusable response.

    Unknown record fields are dropped and missing ones are null. A field of the wrong type makes the
    response unusable.
    """
    page_schema = (
        StructType()
        .add("count", LongType())
        .add("next", StringType())
        .add("results", ArrayType(record_schema))
    )
    page = _parse_strict_json(when(col("http_status") == 200, col("body")), page_schema)
    # The explode blocks predicate pushdown, which would parse every body a second time.
    parsed = responses.withColumn("page", explode(array(page)))
    return parsed.withColumn("page", when(isnotnull("page.results"), col("page")))


def next_url() -> Column:
    """Return a parsed page's `next` URL, or null on the last page. An empty string is treated as null."""
    return nullif("page.next", lit(""))


def failure_reason() -> Column:
    """Return the failure reason for a response with no parsed page."""
    return (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(
            _parse_strict_json(col("body"), PLACEHOLDER_RECORD_SCHEMA).isNull(),
            "bad_json",
        )
        .otherwise("no_results")
    )


def select_best_responses(
    responses: DataFrame, record_schema: DataType, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the latest usable response per URL, falling back to its latest failure with a null `page`."""
    parsed = with_page(responses, record_schema).select(
        *keys,
        "response_id",
        "http_status",
        "page",
        when(isnull("page"), failure_reason()).alias("failure"),
    )
    return latest_per_key(parsed, keys, [isnotnull("page"), "response_id"])


def get_latest_usable_pages(
    responses: DataFrame, record_schema: DataType, keys: Sequence[str] = ("url",)
) -> DataFrame:
    """Return the `response_id` and `page` of the latest usable response for each URL that has one."""
    usable = with_page(
        responses.filter(col("http_status") == 200), record_schema
    ).filter(isnotnull("page"))
    return latest_per_key(
        usable.select(*keys, "response_id", "page"), keys, ["response_id"]
    )


def filter_by_resource(responses: DataFrame, resource: str) -> DataFrame:
    """Return the responses for the given resource."""
    return responses.filter(col("resource") == resource)


def get_start_urls(responses: DataFrame, listing_keys: Sequence[str]) -> DataFrame:
    """Return the `url` of each listing's earliest response."""
    return responses.groupBy(*listing_keys).agg(
        min_by("url", "response_id").alias("url")
    )
