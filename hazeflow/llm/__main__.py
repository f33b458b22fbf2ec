"""Run one of the corpus queries from the command line."""

import inspect
from argparse import ArgumentParser

from pyspark.sql import SparkSession

from hazeflow.llm import queries
from hazeflow.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    """Write a query result as Parquet to the new folder ``output``, or show its first rows."""
    result_df = QUERIES[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def main() -> None:
    parser = ArgumentParser("python -m hazeflow.llm", description=queries.__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="QUERY", help="one of: %(choices)s"
    )
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the corpus folder"
    )
    parser.add_argument("--output", metavar="FOLDER", help="a new folder for all rows")
    args = vars(parser.parse_args())
    run_query(build_session(), **args)


if __name__ == "__main__":
    main()
