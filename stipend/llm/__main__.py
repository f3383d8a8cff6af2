"""Run one corpus operator on a directory of tables and write the full result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from stipend.llm import queries
from stipend.session import build_session

QUERIES = (
    queries.quality_grades,
    queries.document_languages,
    queries.url_verdicts,
    queries.repeated_lines,
    queries.repeated_passages,
    queries.near_duplicate_groups,
    queries.near_duplicate_classes,
    queries.near_duplicate_links,
    queries.fingerprint_neighbours,
    queries.nearest_vectors,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m stipend.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="holds <table>.parquet")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
