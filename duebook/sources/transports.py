"""Transports for the task service: live HTTP, or replay of saved responses."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from duebook.operators.joins import lookup_join
from duebook.operators.ranking import top_per_group
from duebook.sources import pages
from duebook.sources.client import HttpSender, Send, send_to_replay
from duebook.storage.scratch import materialize

PAGE_KEY = ["listing_id", "url"]

_REPLAY_URL = "https://replay.invalid"


class Transport(ABC):
    """Base class for sending requests to a service.

    A request is a row with `listing_id`, `url`, a `sequence` number that increases within the listing,
    and a `follow` flag for whether to follow the page's links.
    """

    base_url: str
    send: Send
    backoff_seconds: float = 0.0

    # Maximum number of consecutive pages a task fetches by following `next` before the result is stored.
    pages_in_a_row: int = 1

    @abstractmethod
    def dispatch(self, requests: DataFrame) -> DataFrame:
        """Partition requests across tasks and attach any data that `send` needs."""

    def look_ahead(self, requests: DataFrame) -> DataFrame:
        """Add requests for any subsequent pages known in advance, so they can be prefetched in parallel."""
        return requests

    def for_sweep(self, sweep_no: int) -> "Transport":
        """Return the transport for a sweep, one of several reads of the same listings. `sweep_no` is 1-based."""
        return self


class HttpTransport(Transport):
    """Sends requests to the live service. `connections` limits the number of concurrent requests."""

    def __init__(
        self,
        base_url: str,
        connections: int = 16,
        backoff_seconds: float = 1.0,
        pages_in_a_row: int = 1000,
    ):
        self.base_url = base_url.rstrip("/")
        self.send = HttpSender(self.base_url)
        self.connections = connections
        self.backoff_seconds = backoff_seconds
        self.pages_in_a_row = pages_in_a_row

    def dispatch(self, requests: DataFrame) -> DataFrame:
        partitioned = requests.repartitionByRange(
            self.connections, "listing_id", "sequence"
        )
        return partitioned.sortWithinPartitions("listing_id", "sequence")


class ReplayTransport(Transport):
    """Replays saved responses, to rerun an extract or test one offline.

    Each URL returns its latest usable response. With `replay_failures`, a URL that also has a saved
    failure returns that first. Responses are selected by id, so bodies are shuffled only in the join to requests.
    """

    base_url = _REPLAY_URL
    send = staticmethod(send_to_replay)

    def __init__(self, responses: DataFrame, replay_failures: bool = False):
        is_usable = isnotnull("page")
        response_id = col("response_id")
        failure_id, success_id = (
            F.max(when(is_usable == usable, response_id)) for usable in (False, True)
        )
        id_columns = {
            "answer_id": coalesce(success_id, failure_id),
            "failure_id": failure_id,
        }
        by_page = pages.with_page(responses, pages.PLACEHOLDER_RECORD_SCHEMA).groupBy(
            *PAGE_KEY
        )
        self._chosen = materialize(
            by_page.agg(*[column.alias(name) for name, column in id_columns.items()])
        )
        self._tries = ["failure_id", "answer_id"] if replay_failures else ["answer_id"]
        self._responses = responses

    def dispatch(self, requests: DataFrame) -> DataFrame:
        joined = requests.join(self._chosen, PAGE_KEY, "left")
        for id_column in self._tries:
            responses = self._responses.select(
                col("response_id").alias(id_column),
                _answer().alias(f"{id_column}_answer"),
            )
            # A sort-merge join sizes partitions by the response bodies; a broadcast join would size them by the short URLs.
            joined = joined.join(responses.hint("merge"), id_column, "left")
        saved_responses = array_compact(
            array(*[f"{id_column}_answer" for id_column in self._tries])
        )
        return joined.select(*requests.columns, saved_responses.alias("saved"))

    def look_ahead(self, requests: DataFrame) -> DataFrame:
        followed_listings = requests.filter(col("follow")).select("listing_id")
        known_pages = self._chosen.select(*PAGE_KEY, col("answer_id").alias("sequence"))
        known_pages = lookup_join(
            known_pages, followed_listings, ["listing_id"], "left_semi"
        )
        by_page = known_pages.unionByName(requests.drop("follow")).groupBy(*PAGE_KEY)
        return by_page.agg(
            F.max("sequence").alias("sequence"), lit(False).alias("follow")
        )


class SweepReplayTransport(Transport):
    """Replays responses recorded during several sweeps over changing listings.

    A request receives its URL's first `tries` responses from that sweep, in order, and times out if there are none.
    """

    base_url = _REPLAY_URL
    send = staticmethod(send_to_replay)

    def __init__(self, responses: DataFrame, sweep_no: int = 1, tries: int = 3):
        self._responses = responses
        self._sweep_no = sweep_no
        self._tries = tries

    def for_sweep(self, sweep_no: int) -> Transport:
        return SweepReplayTransport(self._responses, sweep_no, self._tries)

    def dispatch(self, requests: DataFrame) -> DataFrame:
        sweep_responses = self._responses.filter(col("sweep_no") == self._sweep_no)
        attempts = top_per_group(
            sweep_responses, PAGE_KEY, ["response_id"], self._tries
        )
        ordered_responses = sort_array(
            collect_list(struct("place", _answer().alias("answer")))
        )["answer"]
        joined = requests.join(attempts.hint("merge"), PAGE_KEY, "left")
        return joined.groupBy(*requests.columns).agg(ordered_responses.alias("saved"))


def _answer() -> Column:
    return struct("http_status", "body")
