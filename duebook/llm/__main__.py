"""Run one of the corpus queries on a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from duebook.llm import queries
from duebook.session import build_session
from duebook.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write its result to a new folder and clean up intermediate data."""
    functions = inspect.getmembers(
        queries, lambda member: inspect.getmodule(member) is queries
    )
    queries_by_name = {
        name: function for name, function in functions if not name.startswith("_")
    }
    parser = argparse.ArgumentParser(prog="python -m duebook.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents, labels and benchmark in Parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        queries_by_name[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
