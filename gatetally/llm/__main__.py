"""Apply a corpus operator to the tables of a folder."""

import argparse

from gatetally.llm import queries
from gatetally.session import build_session

COMMANDS = (
    queries.quality_verdicts,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.secret_findings,
    queries.source_mix,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.document_tokens,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m gatetally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="a folder with documents.parquet")
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    result_df = args.query(build_session(), args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
