"""Run one corpus operator with its production settings and write the full result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from staylake.llm import queries
from staylake.session import build_session

COMMANDS = [
    queries.toxicity_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.embedding_duplicates,
    queries.license_labels,
    queries.url_verdicts,
    queries.best_segmentations,
    queries.packed_sequences,
    queries.archived_tokens,
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m staylake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(args.query.__name__)
    args.query(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
