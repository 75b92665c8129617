"""Run a corpus operator on a full table in a data directory and save the result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from primaledger.llm import queries
from primaledger.session import session_builder
from primaledger.workspace import tidy_up


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m primaledger.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]:
            command = commands.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            command.add_argument("data", help="folder of the stored tables")
            command.add_argument(
                "output", help="a new folder for the result, as Parquet"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    with tidy_up():
        args.query(session_builder().getOrCreate(), args.data).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
