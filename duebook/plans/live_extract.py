"""Extract from a large task API in parallel while the source data is changing.

Following `next` links is sequential. Instead, the page count is derived from a listing's first page,
and Spark tasks fetch page ranges in parallel. Concurrent edits shift records between pages, with
three effects:

- A task is read twice. Duplicates are dropped and only its latest state is landed.
- The listing grows beyond the planned pages. Pagination continues from the last planned page's `next` link.
- A task shifts to a page that was already read. Counts may not reveal this, since a delete and an insert
  cancel out. Each listing is therefore read in repeated passes (sweeps), and is complete only once another
  full sweep finds no older task that earlier sweeps missed. Listings that never converge are reported.
"""

import logging
from dataclasses import replace
from datetime import date
from functools import reduce
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from duebook import schemas
from duebook.functions.dates import parse_timestamp
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.plans.extract import UNANSWERED_URLS, extract_name, report_gaps
from duebook.sources.rest import Api, build_initial_requests, linked_requests
from duebook.sources.transports import PAGE_KEY
from duebook.storage.journal import Details, Journal
from duebook.storage.landing import TASKS
from duebook.storage.scratch import materialize, materialize_with_count
from duebook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

INCOMPLETE_LISTINGS = "incomplete_listings"

_PAGE_URL_PATTERN = r"\A(.*[?&]page=)(\d{1,12})(&.*|)\z"
_PAGES_PER_RANGE = 1000

# Cap each wave of requests at this multiple of the highest known page, in case a declared count is wrong.
# The next wave continues from there.
_MAX_GROWTH = 1000


def land_live(
    api: Api,
    start_urls: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    sweeps: int = 4,
    require_complete: bool = False,
) -> Details:
    """Land the deduplicated tasks from `start_urls`, and report listings still unconfirmed after the last sweep.

    Idempotent per run date: a rerun returns the original report without sending any requests, because
    the API would return a later state.
    """
    journal = Journal(warehouse.spark, f"{warehouse.root}/journal/live_extract")
    name = extract_name(TASKS, run_date)
    if (previous_details := journal.get(name)) is not None:
        log.info("The extract %s is already landed", name)
        return previous_details

    pending = materialize(start_urls.select(*PAGE_KEY, lit(0).alias("whole_sweeps")))
    sweep_results = []
    validation_results = []
    for sweep_no in range(1, sweeps + 1):
        sweep_api = replace(api, transport=api.transport.for_sweep(sweep_no))
        sweep = sweep_api.crawl(
            build_initial_requests(pending, follow=False),
            schemas.TASK_DOCUMENT,
            _plan_next_requests,
        )
        sweep_results.append(sweep.withColumn("sweep", lit(sweep_no)))
        fetched = reduce(DataFrame.unionByName, sweep_results)
        validated, unconfirmed_count = materialize_with_count(
            _validate_sweep(fetched, pending, sweep_no), isnotnull("doubt")
        )
        validation_results.append(validated)
        pending = validated.filter(isnotnull("doubt"))
        if unconfirmed_count == 0:
            break

    last_attempts = latest_per_key(
        fetched.drop("page"), PAGE_KEY, [isnull("failure"), "sweep"]
    )
    failed_urls = last_attempts.filter(_has_failed()).select(
        *PAGE_KEY, "attempts", "http_status", "failure"
    )
    details = {
        "sweeps": len(sweep_results),
        UNANSWERED_URLS: warehouse.set_aside(UNANSWERED_URLS, name, failed_urls),
        INCOMPLETE_LISTINGS: warehouse.set_aside(
            INCOMPLETE_LISTINGS, name, pending.drop("is_whole", "is_still")
        ),
    }
    report_gaps(
        details[INCOMPLETE_LISTINGS],
        "listings of tasks may be incomplete",
        require_complete,
    )
    current_pages = _drop_outdated_sweeps(
        fetched, reduce(DataFrame.union, validation_results)
    )
    details["records"] = warehouse.landing.write(
        TASKS, run_date, _get_latest_documents(current_pages)
    )
    journal.record(name, details)
    return details


def _plan_next_requests(wave: DataFrame) -> DataFrame:
    """Plan requests by page number where the listing supports it, falling back to `next` links for the rest."""
    requests_by_page = (
        _plan_numbered_requests(wave)
        .unionByName(linked_requests(wave))
        .groupBy(*PAGE_KEY)
    )
    return requests_by_page.agg(
        F.min("sequence").alias("sequence"), bool_and("follow").alias("follow")
    )


def _plan_numbered_requests(wave: DataFrame) -> DataFrame:
    """Build requests from each listing's highest linked page to its declared last page."""
    prefix, page_number, suffix = (
        regexp_extract("next", _PAGE_URL_PATTERN, group) for group in (1, 2, 3)
    )
    link = struct(
        page_number.cast("long").alias("next_page"),
        prefix.alias("prefix"),
        suffix.alias("suffix"),
    )
    listings = wave.filter(col("next").rlike(_PAGE_URL_PATTERN)).groupBy("listing_id")
    listings = listings.agg(
        F.max(link).alias("link"),
        ceil(try_divide(F.max("page.count"), F.max("size"))).alias("declared_pages"),
    )
    last_page = least("declared_pages", col("link.next_page") * _MAX_GROWTH).alias(
        "last_page"
    )
    page_bounds = listings.filter(
        col("declared_pages") >= col("link.next_page")
    ).select("listing_id", "link.*", last_page)

    # Repartition the ranges before exploding them, so that a large listing is spread across Spark tasks.
    ranges = page_bounds.withColumn(
        "first_page", explode(sequence("next_page", "last_page", lit(_PAGES_PER_RANGE)))
    )
    page_numbers = sequence(
        "first_page", least(col("first_page") + (_PAGES_PER_RANGE - 1), "last_page")
    )
    pages = ranges.repartition("listing_id", "first_page").withColumn(
        "sequence", explode(page_numbers)
    )
    url = concat("prefix", col("sequence").cast("string"), "suffix")
    return pages.select(
        "listing_id", url.alias("url"), "sequence", lit(False).alias("follow")
    )


def _has_failed() -> Column:
    """Match failed requests, excluding a 404 after the first page, which is expected when a listing shrinks."""
    is_past_end = col("http_status").eqNullSafe(HTTPStatus.NOT_FOUND.value) & (
        col("sequence") > 1
    )
    return isnotnull("failure") & ~is_past_end


def _validate_sweep(
    fetched: DataFrame, listings: DataFrame, sweep_no: int
) -> DataFrame:
    """Check each listing in the latest sweep for completeness, setting `doubt` to the reason if it is unconfirmed.

    `is_whole` means every page was read. `is_still` also means no record can have shifted during the sweep:
    the count was constant and no new task appeared, so none was deleted either.
    """
    page_stats = fetched.filter(col("sweep") == sweep_no).groupBy("listing_id")
    page_stats = page_stats.agg(
        count_if(_has_failed()).alias("failed_pages"),
        count("failure").alias("missing_pages"),
        coalesce(F.sum("size"), lit(0)).alias("records_read"),
        F.min("page.count").alias("least_declared"),
        F.max("page.count").alias("most_declared"),
    )
    stats = listings.select(*PAGE_KEY, "whole_sweeps").join(page_stats, "listing_id")
    stats = stats.join(
        _find_newly_seen_tasks(fetched, sweep_no), "listing_id", "left"
    ).fillna(0, ["new_tasks", "missed_tasks"])

    # Without a declared count, there is no way to confirm that a missing page was past the end of the listing.
    is_truncated = coalesce(
        col("records_read") < col("least_declared"), col("missing_pages") > 0
    )
    gap_reason = when(col("failed_pages") > 0, "failed_page").when(
        is_truncated, "short"
    )
    is_count_constant = coalesce(
        col("least_declared") == col("most_declared"), lit(False)
    )
    is_stable = gap_reason.isNull() & is_count_constant & (col("new_tasks") == 0)
    is_confirmed = is_stable | ((col("whole_sweeps") > 0) & (col("missed_tasks") == 0))
    validation_columns = {
        "sweep": lit(sweep_no),
        "doubt": coalesce(gap_reason, when(~is_confirmed, "unconfirmed")),
        "whole_sweeps": col("whole_sweeps") + gap_reason.isNull().cast("int"),
        "is_whole": gap_reason.isNull(),
        "is_still": is_stable,
    }
    return stats.withColumns(validation_columns)


def _find_newly_seen_tasks(fetched: DataFrame, sweep_no: int) -> DataFrame:
    """Count each listing's newly seen tasks. One counts as missed unless created after all previously seen tasks."""
    records = fetched.select(
        "listing_id", "sweep", explode("page.results").alias("record")
    )
    tasks = records.groupBy("listing_id", "record.id").agg(
        (F.min("sweep") == sweep_no).alias("is_new"),
        F.min(parse_timestamp("record.created_at")).alias("created_at"),
    )
    high_watermarks = (
        tasks.filter(~col("is_new"))
        .groupBy("listing_id")
        .agg(F.max("created_at").alias("youngest"))
    )
    is_newer = coalesce(col("created_at") > col("youngest"), lit(False))
    new_tasks = lookup_join(
        tasks.filter("is_new"), high_watermarks, ["listing_id"], "left"
    ).groupBy("listing_id")
    return new_tasks.agg(
        count("*").alias("new_tasks"), count_if(~is_newer).alias("missed_tasks")
    )


def _drop_outdated_sweeps(
    fetched: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Drop sweeps that precede a stable sweep or the last two full sweeps. Tasks seen only in those were deleted."""
    full_sweeps = sort_array(
        collect_list(when(col("is_whole"), col("sweep"))), asc=False
    )
    last_stable = F.max(when(col("is_still"), col("sweep")))
    cutoffs = validation_results.groupBy("listing_id").agg(
        greatest(last_stable, get(full_sweeps, 1), lit(1)).alias("since")
    )
    return lookup_join(fetched, cutoffs, ["listing_id"]).filter(
        col("sweep") >= col("since")
    )


def _get_latest_documents(fetched: DataFrame) -> DataFrame:
    """Return the latest version of each task. Documents without an id are deduplicated by position in the listing."""
    records = fetched.select(
        *PAGE_KEY,
        "sweep",
        "wave",
        "fetch_no",
        posexplode("page.results").alias("index", "task"),
    )
    read_order = struct("sweep", "wave", "fetch_no", "index")
    position = struct(*PAGE_KEY, "index")
    keyed = records.select(
        "task.*",
        read_order.alias("read"),
        when(isnull("task.id"), position).alias("unmatched"),
    )
    latest = latest_per_key(
        keyed, ["id", "unmatched"], [parse_timestamp("updated_at"), "read"]
    )
    return latest.select(
        monotonically_increasing_id().alias("read_no"), *schemas.TASK_DOCUMENT.names
    )
