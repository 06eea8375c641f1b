"""Data quality checks for saved API responses: validity, pagination completeness and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    array_union,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnull,
    lit,
    map_contains_key,
    map_keys,
    schema_of_variant,
    substring,
    try_element_at,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from duebook import schemas
from duebook.operators.chains import summarize_chains, walk_chains
from duebook.operators.joins import lookup_join
from duebook.sources import pages
from duebook.storage.landing import TASKS
from duebook.storage.scratch import materialize


def audit_pages(responses: DataFrame) -> DataFrame:
    """Label each response as `used`, as `superseded` by a later usable one, or with its failure reason."""
    parsed = pages.with_page(responses, StringType()).select(
        "response_id",
        "resource",
        "url",
        when(isnull("page"), pages.failure_reason()).alias("failure"),
        array_size("page.results").alias("record_count"),
    )
    parsed = materialize(parsed)
    latest_usable = (
        parsed.filter(isnull("failure"))
        .groupBy("resource", "url")
        .agg(F.max("response_id").alias("used_id"))
    )
    outcome = coalesce(
        "failure",
        when(col("response_id") == col("used_id"), "used").otherwise("superseded"),
    )
    return lookup_join(parsed, latest_usable, ["resource", "url"], "left").select(
        "response_id", "resource", "url", outcome.alias("outcome"), "record_count"
    )


def audit_pagination_links(responses: DataFrame) -> DataFrame:
    """Report whether each listing's `next` links lead to a final page, and how much of the listing is reachable."""
    listing_keys = ["listing_id", "resource"]
    links = pages.get_latest_usable_pages(
        responses, pages.PLACEHOLDER_RECORD_SCHEMA, [*listing_keys, "url"]
    ).select(
        *listing_keys,
        "url",
        pages.next_url().alias("next"),
        array_size("page.results").alias("size"),
        col("response_id").alias("sequence"),
        col("page.count").alias("declared_count"),
    )
    links = materialize(links)
    start_urls = materialize(pages.get_start_urls(responses, listing_keys))
    outcomes = summarize_chains(
        walk_chains(links, start_urls, listing_keys), links, start_urls, listing_keys
    )

    usable_page_counts = links.groupBy(*listing_keys).agg(count("*").alias("answering"))
    declared_counts = start_urls.join(links, [*listing_keys, "url"]).select(
        *listing_keys, "declared_count"
    )
    unreached_pages = (coalesce("answering", lit(0)) - col("page_count")).alias(
        "unreached_pages"
    )
    joined = outcomes.join(usable_page_counts, listing_keys, "left").join(
        declared_counts, listing_keys, "left"
    )
    return joined.select(*outcomes.columns, unreached_pages, "declared_count")


def detect_schema_drift(
    responses: DataFrame,
    resource: str = TASKS,
    schema: StructType = schemas.TASK_DOCUMENT,
) -> DataFrame:
    """Count records by top-level field and JSON type, including records missing a declared field."""
    usable_pages = pages.get_latest_usable_pages(
        pages.filter_by_resource(responses, resource),
        MapType(StringType(), VariantType()),
    )
    records = usable_pages.select(
        "response_id", explode("page.results").alias("record")
    )
    fields = records.withColumn(
        "field", explode(array_union(map_keys("record"), lit(schema.names)))
    )
    json_type = when(
        map_contains_key("record", col("field")),
        _json_type(try_element_at("record", "field")),
    )
    counts = fields.groupBy(
        "field", json_type.otherwise("absent").alias("json_type")
    ).agg(
        count("*").alias("record_count"),
        F.min("response_id").alias("first_response_id"),
    )
    is_declared = col("field").isin(schema.names).alias("declared")
    return counts.select(
        "field", "json_type", is_declared, "record_count", "first_response_id"
    )


def _json_type(value: Column) -> Column:
    # Map Spark type name prefixes to JSON types; all other types are numeric.
    json_types = {
        "VOID": "null",
        "STRI": "string",
        "BOOL": "boolean",
        "OBJE": "object",
        "ARRA": "array",
    }
    type_by_prefix = create_map(
        *[lit(text) for pair in json_types.items() for text in pair]
    )
    spark_type = coalesce(schema_of_variant(value), lit("VOID"))
    return coalesce(
        try_element_at(type_by_prefix, substring(spark_type, 1, 4)), lit("number")
    )
