"""A durable journal of completed work, used to resume interrupted jobs."""

import json
import logging
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from duebook.storage import files

log = logging.getLogger(__name__)

Details = dict[str, Any]

_SUFFIX = ".json"
_FINISHED = "finished"


class Journal:
    """A folder of small, immutable JSON entries."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def entries(self) -> list[str]:
        """Return the sorted names of all entries."""
        names = files.list_names(self.spark, self.path)
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def get(self, name: str) -> Details | None:
        """Return the details of an entry, or None if it has not been recorded."""
        text = files.read_text(self.spark, f"{self.path}/{name}{_SUFFIX}")
        return None if text is None else json.loads(text)

    def record(self, name: str, details: Details) -> None:
        """Add an entry. Call this only after the corresponding output has been persisted."""
        files.write_new_text(
            self.spark, f"{self.path}/{name}{_SUFFIX}", json.dumps(details)
        )


class RunJournal(Journal):
    """The journal for a single job run.

    Opening it resumes the job's last run if that run is unfinished, and starts a new run otherwise.
    A restart therefore skips completed stages, while a deliberate rerun executes all of them again.
    """

    def __init__(self, spark: SparkSession, job_path: str):
        run_no = max(map(int, files.list_names(spark, job_path)), default=1)
        if Journal(spark, f"{job_path}/{run_no}").get(_FINISHED) is not None:
            run_no += 1
        super().__init__(spark, f"{job_path}/{run_no}")

    def once(self, stage: str, run_stage: Callable[[], Details]) -> Details:
        """Run a stage unless it already completed in this run, and return its details either way."""
        details = self.get(stage)
        if details is None:
            details = run_stage()
            self.record(stage, details)
            log.info("Finished %s: %s", stage, details)
        else:
            log.info("Skipped %s, which an earlier attempt finished", stage)
        return details

    def finish(self) -> None:
        """Mark the run as finished, so that the next run starts from the beginning."""
        self.record(_FINISHED, {})
