"""Extract a resource to the landing zone, from saved responses or by paginating through the API."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    posexplode,
    translate,
)
from pyspark.sql.types import DataType, StringType

from duebook import schemas
from duebook.operators.ordering import with_position
from duebook.session import clone_session
from duebook.sources import pages
from duebook.sources.rest import Api
from duebook.storage.journal import Details
from duebook.storage.landing import TASKS
from duebook.storage.scratch import materialize_with_metrics, scratch_path
from duebook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

UNANSWERED_URLS = "unanswered_urls"
ABORTED_LISTINGS = "aborted_listings"


class IncompleteExtractError(RuntimeError):
    """Part of a resource could not be read, so nothing was landed."""


def extract_name(resource: str, run_date: date) -> str:
    """Return the name under which an extract's reports are quarantined."""
    return f"{resource}-{run_date}"


def land_saved(
    responses: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    resource: str = TASKS,
    require_complete: bool = False,
) -> Details:
    """Land the records from each URL's latest usable response, and quarantine the URLs that have none.

    Records are not deduplicated. With `require_complete`, any quarantined URL fails the job before it lands anything.
    """
    best_responses, bounds = materialize_with_metrics(
        pages.select_best_responses(
            pages.filter_by_resource(responses, resource), _record_type(resource)
        ),
        first=coalesce(F.min("response_id"), lit(0)),
        last=coalesce(F.max("response_id"), lit(0)),
        page_size=greatest(F.max(array_size("page.results")), lit(1)),
    )
    failed_urls = best_responses.filter(isnotnull("failure")).drop("page")
    failed_count = warehouse.set_aside(
        UNANSWERED_URLS, extract_name(resource, run_date), failed_urls
    )
    report_gaps(
        failed_count, f"urls of {resource} never answered usably", require_complete
    )
    return {
        "records": _write_landing(
            _assign_read_order(best_responses, **bounds), warehouse, run_date, resource
        ),
        UNANSWERED_URLS: failed_count,
    }


def scan_and_land(
    api: Api, warehouse: Warehouse, run_date: date, resource: str = TASKS
) -> Details:
    """Paginate through a resource's `next` links and land every record. A persistent page failure aborts the job."""
    scan = api.scan(
        api.whole_listing(warehouse.spark, resource), _record_type(resource)
    )
    aborted_count = warehouse.set_aside(
        ABORTED_LISTINGS, extract_name(resource, run_date), scan.aborted()
    )
    report_gaps(
        aborted_count, f"listings of {resource} were aborted", require_complete=True
    )
    return {
        "records": _write_landing(
            scan.records.withColumnRenamed("record_no", "read_no"),
            warehouse,
            run_date,
            resource,
        )
    }


def report_gaps(count: int, description: str, require_complete: bool = False) -> None:
    """Log a warning if parts of an extract are missing, or raise instead if `require_complete` is set."""
    if count and require_complete:
        raise IncompleteExtractError(
            f"{count} {description}; they are listed in the quarantine"
        )
    if count:
        log.warning("%d %s; they are listed in the quarantine", count, description)


def _record_type(resource: str) -> DataType:
    """Return the declared schema for tasks. Other records stay JSON strings until their schema is inferred."""
    return schemas.TASK_DOCUMENT if resource == TASKS else StringType()


def _assign_read_order(
    best_responses: DataFrame, first: int, last: int, page_size: int
) -> DataFrame:
    """Assign each `record` a `read_no` in response order. Sorts only if the id range would overflow a long."""
    if (last - first + 1) * page_size < 2**63:
        numbered = best_responses.withColumn("position", col("response_id") - first)
    else:
        numbered = with_position(best_responses, ["response_id"])
    records = numbered.select(
        "position", posexplode("page.results").alias("index", "record")
    )
    return records.select(
        (col("position") * page_size + col("index")).alias("read_no"), "record"
    )


def _write_landing(
    records: DataFrame, warehouse: Warehouse, run_date: date, resource: str
) -> int:
    typed = (
        records.select("read_no", "record.*")
        if resource == TASKS
        else _with_inferred_schema(records)
    )
    return warehouse.landing.write(resource, run_date, typed)


def _with_inferred_schema(records: DataFrame) -> DataFrame:
    """Parse JSON records, inferring the schema from all of them so that rare fields also get a column."""
    jsonl_path = scratch_path(records.sparkSession, "json-lines")
    # Line breaks inside JSON strings are escaped, so this only replaces formatting whitespace.
    records.select(translate(coalesce("record", lit("{}")), "\r\n", "  ")).write.text(
        jsonl_path
    )

    typed = clone_session(
        records.sparkSession, {"spark.sql.caseSensitive": "true"}
    ).read.json(jsonl_path)
    if not typed.columns:
        # Parquet cannot store a table without columns.
        return typed.select(lit(None).cast("long").alias("id"))
    return typed.toDF(*_disambiguate_names(typed.columns))


def _disambiguate_names(names: list[str]) -> list[str]:
    """Append underscores to names that differ only in case, since JSON is case-sensitive and Spark's readers are not."""
    used_names, renamed = set(), {}
    for name in sorted(names, key=lambda name: name != name.lower()):
        renamed[name] = name
        while renamed[name].lower() in used_names:
            renamed[name] += "_"
        used_names.add(renamed[name].lower())
    return [renamed[name] for name in names]
