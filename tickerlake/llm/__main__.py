"""Run one corpus operator over its table and store the result."""

import argparse
import inspect
from collections.abc import Sequence

from tickerlake.llm import queries
from tickerlake.session import get_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickerlake.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--save", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](get_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
