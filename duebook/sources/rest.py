"""Read the paginated API as a Spark job.

Requests are rows of a DataFrame. Tasks fetch them, Spark parses the bodies, and each wave of requests
is materialized before it is read, so that losing an executor repeats only its unfinished requests.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType

from duebook import schemas
from duebook.frames import create_df_from_tuples
from duebook.operators.chains import COMPLETE, summarize_chains, walk_chains
from duebook.operators.joins import lookup_join
from duebook.operators.ranking import latest_per_key
from duebook.sources import pages
from duebook.sources.client import FETCHED_SCHEMA, Client, Credentials
from duebook.sources.transports import PAGE_KEY, Transport
from duebook.storage.scratch import materialize, materialize_with_count, scratch_path


class Scan(NamedTuple):
    """The result of a scan: the records of fully read listings, and the outcome of every listing."""

    records: DataFrame
    listings: DataFrame

    def aborted(self) -> DataFrame:
        """Return the listings that stopped at a failed or already visited URL, given in `stop_url`."""
        return self.listings.where(col("outcome") != COMPLETE)


@dataclass(frozen=True)
class Api:
    """Reads the task service through a transport. Each request is tried up to `attempts` times."""

    transport: Transport
    credentials: Credentials
    attempts: int = 3

    def whole_listing(self, spark: SparkSession, resource: str) -> DataFrame:
        """Return a single row with the start URL of a resource's unfiltered listing."""
        return create_df_from_tuples(
            spark,
            [(1, f"{self.transport.base_url}/api/{resource}/")],
            "listing_id bigint, url string",
        )

    def crawl(
        self,
        requests: DataFrame,
        record_schema: DataType,
        plan_requests: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Fetch requests in waves, deriving each from the last with `plan_requests`, until no new pages remain.

        Each row has its `wave` and either a parsed `page` or a `failure` reason. Waves are partitions of one
        folder and are read in a single scan, so the query plan does not grow with the number of waves.
        """
        spark = requests.sparkSession
        waves_path = scratch_path(spark, "waves")
        requests = self.transport.look_ahead(requests)
        for wave_no in count():
            wave = self._fetch(requests, record_schema)
            wave.write.parquet(f"{waves_path}/wave={wave_no}")
            fetched = spark.read.schema(
                wave.withColumn("wave", lit(wave_no)).schema
            ).parquet(waves_path)
            next_requests = plan_requests(fetched.where(col("wave") == wave_no))
            requests, request_count = materialize_with_count(
                next_requests.join(fetched, PAGE_KEY, "left_anti")
            )
            if request_count == 0:
                return fetched

    def scan(
        self, start_urls: DataFrame, record_schema: DataType = schemas.TASK_DOCUMENT
    ) -> Scan:
        """Paginate each listing from its start `url`, returning every `record` with its `page_no` and `record_no`.

        A listing with a failed page or a cycle returns no records, since partial results would look complete.
        """
        start_urls = materialize(start_urls.select(*PAGE_KEY))
        fetched = self.crawl(
            build_initial_requests(start_urls, follow=True),
            record_schema,
            linked_requests,
        )
        usable_pages = fetched.where(isnull("failure")).select(
            *PAGE_KEY, "next", "size", "sequence", "wave", "fetch_no"
        )
        links = latest_per_key(usable_pages, PAGE_KEY, ["wave", "fetch_no"])
        reachable_pages = materialize(walk_chains(links, start_urls, ["listing_id"]))

        complete_listings = reachable_pages.where(isnull("next")).select("listing_id")
        page_offsets = lookup_join(
            reachable_pages, complete_listings, ["listing_id"], "left_semi"
        )
        records = page_offsets.join(
            fetched.select("wave", "fetch_no", "page"), ["wave", "fetch_no"]
        ).select(
            "listing_id",
            "records_before",
            "page_no",
            posexplode("page.results").alias("index", "record"),
        )
        record_no = (col("records_before") + col("index") + 1).alias("record_no")
        listings = summarize_chains(reachable_pages, links, start_urls, ["listing_id"])
        return Scan(
            records.select("listing_id", record_no, "page_no", "record"), listings
        )

    def _fetch(self, requests: DataFrame, record_schema: DataType) -> DataFrame:
        transport = self.transport
        client = Client(
            transport.send,
            transport.base_url,
            self.credentials,
            self.attempts,
            transport.backoff_seconds,
        )
        page_limit = (
            when(col("follow"), transport.pages_in_a_row).otherwise(1).alias("pages")
        )
        dispatched = transport.dispatch(
            requests.select(*PAGE_KEY, "sequence", page_limit)
        )
        parsed = pages.with_page(
            dispatched.mapInArrow(
                client.fetch_batches, from_arrow_schema(FETCHED_SCHEMA)
            ),
            record_schema,
        )
        metadata_columns = {
            "fetch_no": monotonically_increasing_id(),
            "next": pages.next_url(),
            "size": array_size("page.results"),
            "failure": when(isnull("page"), pages.failure_reason()),
        }
        return parsed.withColumns(metadata_columns).drop("body")


def build_initial_requests(start_urls: DataFrame, follow: bool) -> DataFrame:
    """Build the request for the first page of each listing."""
    return start_urls.select(
        *PAGE_KEY, lit(1).cast("long").alias("sequence"), lit(follow).alias("follow")
    )


def linked_requests(fetched: DataFrame) -> DataFrame:
    """Build requests for the `next` links of fetched pages."""
    by_next_url = fetched.where(isnotnull("next")).groupBy(
        "listing_id", col("next").alias("url")
    )
    return by_next_url.agg(
        (F.min("sequence") + 1).alias("sequence"), lit(True).alias("follow")
    )
