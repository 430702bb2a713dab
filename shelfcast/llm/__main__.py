"""Run a corpus query on a data folder: ``python -m shelfcast.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from shelfcast.llm.queries import QUERIES
from shelfcast.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m shelfcast.llm",
        description="Prepare a text corpus for language-model training.",
        epilog="\n".join(
            f"{name:<25}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="query",
        help="one of the queries below",
    )
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument("output", help="a new folder for the result as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](
        start_session(f"shelfcast {args.query}"), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
