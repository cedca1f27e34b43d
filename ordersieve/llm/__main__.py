"""Run one corpus operator over a folder of tables and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ordersieve.llm import queries
from ordersieve.session import build_session
from ordersieve.sources.sinks import overwrite


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ordersieve.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        parameters = inspect.signature(query).parameters
        if query.__module__ == queries.__name__ and "data_dir" in parameters:
            query_parser = subparsers.add_parser(
                name, help=inspect.getdoc(query).splitlines()[0]
            )
            query_parser.add_argument(
                "--data-dir",
                required=True,
                help="folder of the tables, each named <table>.parquet",
            )
            query_parser.add_argument(
                "--result", required=True, help="Parquet path of the result"
            )
            if "output_root" in parameters:
                query_parser.add_argument(
                    "--output",
                    dest="output_root",
                    help="root of the files that it writes",
                )
            query_parser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    result_path = options.pop("result")
    overwrite(query(build_session(), **options), result_path).show()


if __name__ == "__main__":
    main()
