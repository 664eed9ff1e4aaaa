"""Command-line interface with one subcommand per job, for manual and scheduled runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from duecourse import commands
from duecourse.ml.learners import DEFAULT_SETTINGS, SettingsError
from duecourse.ml.selection import DEFAULT_MIN_RATIO
from duecourse.plans.database import publish_database
from duecourse.plans.inputs import JobInputs
from duecourse.plans.ledger import RETRY_DELAY
from duecourse.quality.checks import DataQualityError
from duecourse.session import create_session
from duecourse.sources.schemas import SchemaError
from duecourse.sources.tables import Sources
from duecourse.storage.catalog import list_databases
from duecourse.storage.scratch import release_scratch
from duecourse.storage.warehouse import Warehouse
from duecourse.streaming.jobs import JOBS

log = logging.getLogger(__name__)


def _add_landing_options(parser: ArgumentParser, needs_date: bool = False) -> None:
    parser.add_argument(
        "--drops", required=True, help="folder that holds data/ and data/<yyyy-mm-dd>/"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        required=needs_date,
        help="day to load in place of data/",
    )
    parser.add_argument(
        "--order-files",
        default="orders*",
        help="glob of the order files (default: %(default)s)",
    )
    parser.add_argument(
        "--visit-files",
        default="visits*",
        help="glob of the web-log files (default: %(default)s)",
    )


def _add_retry_options(parser: ArgumentParser) -> None:
    help_text = (
        "seconds to wait before a failed task is tried again (default: %(default)s)"
    )
    parser.add_argument(
        "--retry-pause", type=float, default=RETRY_DELAY.total_seconds(), help=help_text
    )


def _add_facet_options(parser: ArgumentParser) -> None:
    for facet in ("market", "mode", "department"):
        parser.add_argument(
            f"--{facet}",
            action="append",
            help="may be given several times (default: all)",
        )


def _add_tree_options(parser: ArgumentParser) -> None:
    for setting in ("trees", "depth", "seed"):
        default = getattr(DEFAULT_SETTINGS, setting)
        parser.add_argument(
            f"--{setting}", type=int, default=default, help="default: %(default)s"
        )


def _add_feature_selection_options(parser: ArgumentParser) -> None:
    help_text = (
        "least share of the top feature's importance to be kept (default: %(default)s)"
    )
    parser.add_argument(
        "--min-ratio", type=float, default=DEFAULT_MIN_RATIO, help=help_text
    )


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        help="model version (default: the bundle in service, or else 'stored')",
    )


def _add_quality_gate_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--force", action="store_true", help="run even if the latest refresh failed"
    )


def _add_time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        required=True,
        help="check time, as 2026-03-01T12:00",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="duecourse",
        description="Order fulfilment analytics and late-delivery prediction.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse",
            required=True,
            help="folder of the published tables and models",
        )
        subparser.add_argument(
            "--data",
            help="folder of <table>.parquet, for tables that the warehouse lacks",
        )
        subparser.add_argument(
            "--database",
            help="catalog database under which to publish the warehouse from now on",
        )
        subparser.add_argument(
            "--master", help="Spark master; leave it out under spark-submit"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("load", commands.load, _add_landing_options)
    add_command(
        "refresh", commands.daily_refresh, _add_landing_options, _add_retry_options
    )
    add_command(
        "day",
        commands.production_day,
        partial(_add_landing_options, needs_date=True),
        _add_retry_options,
        _add_model_options,
    )
    add_command("build", commands.build)
    add_command("check", commands.check)
    add_command("quarantine", commands.quarantine)

    dashboard = add_command("dashboard", commands.dashboard, _add_facet_options)
    dashboard.add_argument(
        "--predictions", help="exported test predictions to show in place of the latest"
    )

    add_command(
        "select-features",
        commands.select_features,
        _add_quality_gate_options,
        _add_tree_options,
        _add_feature_selection_options,
    )
    train = add_command(
        "train",
        commands.train,
        _add_quality_gate_options,
        _add_tree_options,
        _add_feature_selection_options,
    )
    train.add_argument(
        "--by-time",
        action="store_true",
        help="split by time and select features first; no promotion",
    )

    score = add_command(
        "score", commands.score, _add_quality_gate_options, _add_model_options
    )
    score.add_argument(
        "--date", type=date.fromisoformat, help="snapshot day to score (default: all)"
    )

    add_command("monitor", commands.monitor, _add_model_options, _add_time_options)
    retrain = add_command(
        "retrain",
        commands.retrain,
        _add_quality_gate_options,
        _add_model_options,
        _add_time_options,
        _add_tree_options,
    )
    retrain.add_argument(
        "--min-auc-gain",
        type=float,
        default=0.0,
        help="margin that the new model must win by",
    )

    models = add_command("models", commands.models)
    models.add_argument(
        "--promote",
        metavar="VERSION",
        help="bundle to put in service, also to roll back",
    )

    stream = add_command("stream", commands.stream)
    stream.add_argument("job", choices=JOBS, help="the table to keep current")
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files per source table",
    )

    export = add_command("export", commands.export)
    export.add_argument("table")
    export.add_argument("folder", help="must not exist yet")

    add_command("unused", commands.unused)

    sql = add_command("sql", commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the whole result; else its start is shown",
    )
    sql.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="of the output (default: %(default)s)",
    )
    return parser


def run(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command and return its exit code: 1 for missing files or schema, settings or data quality errors."""
    external_sources = Sources(spark, args.data) if args.data else None
    warehouse = Warehouse.at(spark, args.warehouse)
    try:
        args.command(JobInputs(warehouse, external_sources), args)
    except (DataQualityError, SchemaError, SettingsError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    for database in {args.database, *list_databases(warehouse)} - {None}:
        publish_database(warehouse, database)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duecourse").setLevel(logging.INFO)
    with create_session(args.master) as spark:
        try:
            return run(spark, args)
        finally:
            release_scratch(spark)
