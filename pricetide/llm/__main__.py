"""Run a corpus job from the command line: ``python -m pricetide.llm JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pricetide.llm import queries
from pricetide.plans.outputs import output_folder, save_table
from pricetide.session import build_session

REPORTS = (
    queries.exact_dedup,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.language_id,
    queries.quality_resampling,
    queries.personal_data,
    queries.source_mixing,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricetide.llm", description="Run one corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*REPORTS, queries.token_output):
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder that holds the Parquet input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        if job in REPORTS:
            subparser.add_argument("--output", help="folder to save the result in")
        else:
            subparser.add_argument(
                "--output", required=True, help="new folder for the shards"
            )
            subparser.add_argument(
                "--tokenizer", metavar="FILE", help="a tokenizer's JSON file"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    if args.job in REPORTS:
        result = args.job(spark, args.data_dir)
        if args.output:
            result = save_table(
                result, output_folder(spark, args.output, args.job.__name__)
            )
    else:
        result = args.job(
            spark, args.data_dir, output=args.output, tokenizer=args.tokenizer
        )
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
