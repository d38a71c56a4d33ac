"""Command-line interface for the scheduled jobs."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from tillguard.errors import TillguardError
from tillguard.plans.corrections import apply_source_changes, back_out_delivery
from tillguard.plans.loading import check_constraints, load_warehouse
from tillguard.plans.nightly import run_nightly
from tillguard.plans.presets import DOCUMENTED, PRESETS
from tillguard.plans.reporting import update_report
from tillguard.plans.review import QUEUED_PERCENT, queue_for_review, train_review_model
from tillguard.plans.staging import StageResult, stage_all
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.session import build_session
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.extracts import (
    FRAUD_REVIEWS,
    CatalogSource,
    JdbcSource,
    ParquetSource,
    Source,
)
from tillguard.sources.tables import Warehouse
from tillguard.streaming.loads import watch_drop_folder
from tillguard.streaming.report import run_live_report

log = logging.getLogger(__name__)

# Exit codes in addition to 0 (success) and 2 (usage error).
EXIT_ABORTED = 1
EXIT_FILES_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as JSON and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillguard").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse, args.strict)
    try:
        summary = args.command(warehouse, args)
    except TillguardError as error:
        log.error("%s", error)
        return EXIT_ABORTED
    print(json.dumps(summary))
    return EXIT_FILES_FAILED if summary.get("failed_files") else 0


def nightly(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """stage, load and report in one run"""
    summary = run_nightly(
        warehouse.spark,
        args.drop_folder,
        warehouse.location,
        args.run_date,
        _source(warehouse.spark, args),
        PRESETS[args.preset],
        _build_rule_settings(args),
        warehouse.strict,
    )
    return {
        **_file_counts(summary.staging),
        "rows_written": summary.rows_written,
        "hits": summary.hits,
    }


def stage(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """stage the waiting files and the source tables"""
    drop_folder = DropFolder(warehouse.spark, args.drop_folder)
    source = _source(warehouse.spark, args)
    return _file_counts(
        stage_all(
            warehouse, drop_folder, source, PRESETS[args.preset].versioned_terminals
        )
    )


def check(warehouse: Warehouse, _: argparse.Namespace) -> dict:
    """list the staged rows that break a constraint"""
    return {"violations": check_constraints(warehouse, warehouse)}


def load(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """move staged rows into the dimensions and facts"""
    return {"rows_written": load_warehouse(warehouse, PRESETS[args.preset])}


def report(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """apply the fraud rules and extend the report"""
    return {
        "hits": update_report(
            warehouse, args.run_date, PRESETS[args.preset], _build_rule_settings(args)
        )
    }


def refresh(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """reload the source tables and report the hits that their changes bring out"""
    source = _source(warehouse.spark, args)
    return {
        "hits": apply_source_changes(
            warehouse, source, args.run_date, _build_rule_settings(args)
        )
    }


def back_out(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """take one day's delivery out of the facts, the terminal history and the report"""
    return {
        "report_rows": back_out_delivery(
            warehouse, args.delivery_date, _build_rule_settings(args)
        )
    }


def train(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """learn a fraud score from the deliveries and verdicts before the run date"""
    reviews_df = warehouse.spark.read.schema(FRAUD_REVIEWS.ddl).parquet(args.reviews)
    train_review_model(
        warehouse, reviews_df, args.run_date, args.model, _build_rule_settings(args)
    )
    return {"model": args.model}


def review(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """score the run date's delivery with a stored model and queue its likeliest frauds"""
    locations = args.model, warehouse.location
    return {
        "queued": queue_for_review(
            warehouse.spark,
            *locations,
            args.run_date,
            _build_rule_settings(args),
            args.top,
        )
    }


def watch(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """stage transaction files as they arrive"""
    query = watch_drop_folder(
        warehouse, DropFolder(warehouse.spark, args.drop_folder), every=args.every
    )
    query.awaitTermination()
    return {}


def live(warehouse: Warehouse, args: argparse.Namespace) -> dict:
    """load arriving deliveries and keep the live report current"""
    query = run_live_report(
        warehouse.spark,
        args.inbox,
        warehouse.location,
        _build_rule_settings(args),
        args.every,
        warehouse.strict,
    )
    query.awaitTermination()
    return {}


def _build_parser() -> argparse.ArgumentParser:
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)

    common_opts = make_parent_parser()
    common_opts.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    common_opts.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common_opts.add_argument(
        "--strict", action="store_true", help="stop at a failed file or offending row"
    )

    drop_folder_opts = make_parent_parser()
    drop_folder_opts.add_argument(
        "--drop-folder", required=True, help="where the branches deliver their files"
    )

    source_opts = make_parent_parser()
    source_opts.add_argument(
        "--source",
        required=True,
        help="a Parquet folder, catalog:<namespace> or a JDBC URL",
    )
    source_opts.add_argument(
        "--jdbc-config",
        type=Path,
        help='a JSON file: "properties", "split_points", "connections"',
    )

    preset_opts = make_parent_parser()
    preset_opts.add_argument(
        "--preset",
        choices=PRESETS,
        default=DOCUMENTED.name,
        help="the edition of the rules",
    )

    run_date_opts = make_parent_parser()
    run_date_opts.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="YYYY-MM-DD; default: today",
    )

    rule_opts = make_parent_parser()
    rule_opts.add_argument(
        "--city-minutes", type=_minutes, default=DEFAULT_SETTINGS.city_window
    )
    rule_opts.add_argument(
        "--probing-minutes", type=_minutes, default=DEFAULT_SETTINGS.probing_window
    )
    rule_opts.add_argument(
        "--chain-length", type=int, default=DEFAULT_SETTINGS.chain_length
    )
    rule_opts.add_argument("--success-code", default=DEFAULT_SETTINGS.success)
    rule_opts.add_argument("--failure-code", default=DEFAULT_SETTINGS.failure)

    stream_opts = make_parent_parser()
    stream_opts.add_argument(
        "--every",
        help='keep running at this interval, such as "1 minute"; default: catch up and stop',
    )

    inbox_opts = make_parent_parser()
    inbox_opts.add_argument(
        "--inbox", required=True, help="where Parquet deliveries are published"
    )

    delivery_opts = make_parent_parser()
    delivery_opts.add_argument(
        "--delivery-date",
        type=date.fromisoformat,
        required=True,
        help="the date of its files",
    )

    model_opts = make_parent_parser()
    model_opts.add_argument(
        "--model", required=True, help="the folder of the fraud model"
    )

    training_opts = make_parent_parser()
    training_opts.add_argument(
        "--reviews",
        required=True,
        help="Parquet with transaction_id, review_dt and is_fraud",
    )

    queue_opts = make_parent_parser()
    queue_opts.add_argument(
        "--top",
        type=int,
        default=QUEUED_PERCENT,
        help="the percentage of unflagged facts to queue",
    )

    parser = argparse.ArgumentParser(
        prog="tillguard", description="A bank's warehouse load and card-fraud report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, parent_parsers in {
        nightly: [drop_folder_opts, source_opts, preset_opts, run_date_opts, rule_opts],
        stage: [drop_folder_opts, source_opts, preset_opts],
        check: [],
        load: [preset_opts],
        report: [preset_opts, run_date_opts, rule_opts],
        refresh: [source_opts, run_date_opts, rule_opts],
        back_out: [delivery_opts, rule_opts],
        train: [model_opts, training_opts, run_date_opts, rule_opts],
        review: [model_opts, queue_opts, run_date_opts, rule_opts],
        watch: [drop_folder_opts, stream_opts],
        live: [inbox_opts, stream_opts, rule_opts],
    }.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[common_opts, *parent_parsers]
        )
        subparser.set_defaults(command=command)
    return parser


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_rule_settings(args: argparse.Namespace) -> RuleSettings:
    return RuleSettings(
        args.city_minutes,
        args.probing_minutes,
        args.chain_length,
        args.success_code,
        args.failure_code,
    )


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        config = json.loads(args.jdbc_config.read_text()) if args.jdbc_config else {}
        return JdbcSource(spark, args.source, **config)
    if args.source.startswith("catalog:"):
        return CatalogSource(spark, args.source.removeprefix("catalog:"))
    return ParquetSource(spark, args.source)


def _file_counts(result: StageResult) -> dict:
    return {"loaded_files": result.loaded_files, "failed_files": result.failed_files}
