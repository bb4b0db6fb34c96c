"""Run a predefined corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelhouse.llm.queries import QUERIES
from reelhouse.scratch import scratch_scope
from reelhouse.session import build_session, local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the query and clean up its intermediate tables."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser("reelhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--inputs", required=True, help="folder of input tables")
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to"
    )
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    args = parser.parse_args(argv)
    spark = (
        SparkSession.getActiveSession()
        or (local_session if args.local else build_session)()
    )
    with scratch_scope(spark):
        queries_by_name[args.query](spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
