"""Command-line interface for running jobs with ``spark-submit`` or ``python -m tillroll``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillroll.operators.sampling import DEFAULT_FRACTION, DEFAULT_SEED
from tillroll.plans import profile
from tillroll.plans.ingest import BATCH, REALTIME, ingest
from tillroll.plans.warehouse import build_from_landed, control_totals
from tillroll.registry import QUERIES
from tillroll.session import get_cluster_session
from tillroll.sources.landing import DATASETS, LandingTable
from tillroll.sources.tables import Table

_SHOWN_ROWS, _SHOWN_CHARACTERS = 100, 60


def _ingest(spark: SparkSession, given: argparse.Namespace) -> None:
    row_count = ingest(spark, given.warehouse, given.dataset, given.source, given.mode)
    print(f"landed {row_count} rows of {given.dataset}")


def _seed(spark: SparkSession, given: argparse.Namespace) -> None:
    stores = LandingTable(spark, given.warehouse, "Store_Data")
    stores.seed(given.source)
    print(f"seeded {stores.raw().count()} stores")


def _build(spark: SparkSession, given: argparse.Namespace) -> None:
    build = build_from_landed(spark, given.warehouse).raise_on_failure()
    control_totals(build).show(truncate=False)


def _profile(spark: SparkSession, given: argparse.Namespace) -> None:
    sample = profile.sample_export(spark, given.source, given.fraction, given.seed)
    report = profile.write_profile(sample, given.report, given.as_of)
    profile.collect_key_metrics(report).show(_SHOWN_ROWS, truncate=False)


def _query(spark: SparkSession, given: argparse.Namespace) -> None:
    result = QUERIES[given.name](spark, given.data_dir)
    if given.output:
        Table(spark, given.output).replace(result)
    else:
        result.show(_SHOWN_ROWS, truncate=_SHOWN_CHARACTERS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    command = subparsers.add_parser(
        "ingest", help="land a CSV export in its dataset's table"
    )
    command.add_argument("warehouse")
    command.add_argument("dataset", choices=DATASETS)
    command.add_argument("source", help="a CSV file or a folder of them")
    command.add_argument("--mode", choices=[BATCH, REALTIME], default=BATCH)
    command.set_defaults(job=_ingest)

    command = subparsers.add_parser("seed", help="load the hand-kept store list")
    command.add_argument("warehouse")
    command.add_argument("source", help="a CSV file or a folder of them")
    command.set_defaults(job=_seed)

    command = subparsers.add_parser(
        "build", help="build all models from the landed tables"
    )
    command.add_argument("warehouse")
    command.set_defaults(job=_build)

    command = subparsers.add_parser(
        "profile", help="profile a sample of CSV sales exports"
    )
    command.add_argument("report", help="the folder for the report's tables")
    command.add_argument("source", help="a CSV file or a folder of them")
    command.add_argument("--fraction", type=float, default=DEFAULT_FRACTION)
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)
    command.add_argument(
        "--as-of", type=date.fromisoformat, help="later dates count as future"
    )
    command.set_defaults(job=_profile)

    command = subparsers.add_parser(
        "query", help="run a query on a folder of raw tables"
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    command.set_defaults(job=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, exiting with a non-zero status if its input is rejected or it fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.job(get_cluster_session(), args)
    except (ValueError, FileExistsError, AnalysisException) as exc:
        sys.exit(f"tillroll: {exc}")


if __name__ == "__main__":
    main()
