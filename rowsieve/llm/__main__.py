"""Apply one operator to a data directory: ``python -m rowsieve.llm <operator> <data> <output>``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rowsieve.llm.queries import QUERIES
from rowsieve.session import cluster_session, local_session
from rowsieve.sources.filesystem import Location


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator with its production settings, and write its result as Parquet."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m rowsieve.llm", description=main.__doc__
    )
    parser.add_argument("operator", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder that holds <table>.parquet")
    parser.add_argument("output", help="new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with that many cores"
    )
    args = parser.parse_args(argv)

    spark = spark or (local_session(args.cores) if args.cores else cluster_session())
    Location(spark, args.output).require_absent()
    queries_by_name[args.operator](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
