"""Run a corpus query against a data directory and write the full result as Parquet."""

import argparse
from collections.abc import Sequence

from areapulse.llm import queries
from areapulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m areapulse.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in vars(queries).items():
        if name.startswith("run_"):
            subparser = subparsers.add_parser(
                name.removeprefix("run_"), help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "--input", required=True, help="folder with the tables"
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(options.master), options.input).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
