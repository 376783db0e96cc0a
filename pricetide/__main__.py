"""Run a job from the command line: ``python -m pricetide JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from pricetide.period import INDEX_PERIOD, Period
from pricetide.plans import (
    behaviour,
    catalogue,
    delivery,
    estimates,
    indices,
    loading,
    models,
    monthly,
    panel,
    quality,
    revisions,
    saved_series,
    streams,
    taxonomy,
    weights,
)
from pricetide.plans.outputs import output_folder, save_table
from pricetide.session import build_session
from pricetide.sources.database import Database

JOB_MODULES = (
    delivery,
    loading,
    taxonomy,
    weights,
    indices,
    revisions,
    saved_series,
    panel,
    quality,
    monthly,
    behaviour,
    catalogue,
    estimates,
    models,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation == "DataFrame"
    }


def _year(text: str) -> Period:
    return Period(date(int(text), 1, 1), date(int(text), 12, 31))


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    job_params = inspect.signature(job).parameters
    if "data_dir" in job_params:
        parser.add_argument(
            "data_dir", help="folder that holds the Parquet input tables"
        )
    if "database" in job_params:
        for table in ("prices", "products", "categories"):
            parser.add_argument(
                f"--{table}", metavar="TABLE", help=f"the SQL table of {table}"
            )
        parser.add_argument("--database", type=Database, metavar="JDBC_URL")
    parser.add_argument("--output", help="folder to save results in")
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    if "period" in job_params:
        parser.add_argument(
            "--start", type=date.fromisoformat, default=INDEX_PERIOD.start
        )
        parser.add_argument("--end", type=date.fromisoformat, default=INDEX_PERIOD.end)
    if "algorithm" in job_params:
        parser.add_argument("--algorithm", nargs="+", choices=indices.ALGORITHMS)
    if "base_date" in job_params:
        parser.add_argument("--base-date", type=date.fromisoformat)
    if "base" in job_params:
        parser.add_argument("--base-year", dest="base", type=_year, metavar="YEAR")
    if "buckets" in job_params:
        parser.add_argument(
            "--buckets", type=int, help="how many features names are hashed into"
        )
    if "min_probability" in job_params:
        parser.add_argument(
            "--min-probability", type=float, help="leave out less likely errors"
        )
    if "delivery" in job_params:
        parser.add_argument("--delivery", help="folder of delivered GBK files")
    if "inbox" in job_params:
        parser.add_argument(
            "--inbox", help="folder in which Parquet files of collector lines land"
        )
    if "inbox_bytes" in job_params:
        parser.add_argument(
            "--inbox-bytes", type=int, help="size that the inbox will reach"
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="pricetide", description="Run one price index job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_job_arguments(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    args = parser.parse_args(argv)

    job = discover_jobs()[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value
    }
    if "period" in job_params:
        try:
            options["period"] = Period(args.start, args.end)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("pricetide").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, **options)
    if args.output and "output" not in job_params:
        result = save_table(result, output_folder(spark, args.output, args.job))
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
