"""Apply a corpus operator to the documents in a data directory: ``python -m beatlake.llm``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from beatlake.llm import queries
from beatlake.session import build_session

COMMANDS = {
    "quality": queries.quality_verdicts,
    "near-duplicates": queries.near_duplicate_components,
    "repeats": queries.texts_without_repeats,
    "secrets": queries.secret_spans,
    "toxicity": queries.toxicity_scores,
    "language": queries.language_predictions,
    "language-model": queries.language_model_scores,
    "tokens": queries.token_round_trips,
    "packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and write its result as Parquet."""
    parser = ArgumentParser(
        prog="beatlake.llm", description="Prepare a text corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder with documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
