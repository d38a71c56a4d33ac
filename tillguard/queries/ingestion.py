"""Queries that stage feed files and source tables, or run the full nightly job."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.analytics.deliveries import compute_control_totals
from tillguard.operators.dimensions import DIMENSIONS
from tillguard.operators.keys import union_all
from tillguard.plans import staging
from tillguard.plans.nightly import run_nightly
from tillguard.plans.presets import CODED, DOCUMENTED, Preset
from tillguard.queries.inputs import Extracts, create_temp_warehouse
from tillguard.session import run_concurrently
from tillguard.sources import feeds
from tillguard.sources.extracts import FEED_FILES
from tillguard.sources.tables import Warehouse

# Default nightly run date, matching the latest pending files.
RUN_DATE = date(2024, 4, 1)


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full nightly job with the coded rules and return the stored fraud report."""
    return _nightly_report(spark, data_dir, run_date, CODED).drop(
        *schemas.HIT_KEY_COLUMNS
    )


def daily_run_documented(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full nightly job with the documented rules and return the stored fraud report."""
    return _nightly_report(spark, data_dir, run_date, DOCUMENTED)


def stage_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all feed files and source tables, and return the load outcome of each file."""
    extracts = Extracts(spark, data_dir)
    result = staging.stage_all(
        create_temp_warehouse(spark), extracts.drop_folder(), extracts
    )
    return result.outcomes.drop(*schemas.FILE_STATE_COLUMNS)


def stage_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows from transaction files that load successfully."""
    staged = _stage(spark, data_dir, feeds.TRANSACTIONS).read(schemas.STG_TRANSACTIONS)
    return staged.select("file_path", "file_date", *schemas.TRANSACTION_COLUMNS)


def stage_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows from terminal workbooks that load successfully, flagging each branch's latest file."""
    staged = staging.staged_workbook_rows(_stage(spark, data_dir, feeds.TERMINALS))
    return staged.select(
        "file_path", "file_date", *schemas.TERMINAL_COLUMNS, "is_latest"
    )


def stage_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows from blacklist workbooks that load successfully."""
    staged = _stage(spark, data_dir, feeds.BLACKLIST).read(schemas.STG_BLACKLIST)
    return staged.select("file_path", "file_date", *schemas.BLACKLIST_COLUMNS)


def extract_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the clients, accounts and cards to staging, and return control totals for each staged column."""
    warehouse = create_temp_warehouse(spark)
    staging.copy_source_tables(warehouse, Extracts(spark, data_dir))
    return union_all(
        compute_control_totals(warehouse.read(dimension.staged), dimension.staged)
        for dimension in DIMENSIONS
    )


def resume_file_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to load every feed file not marked as processed, and return the updated load ledger."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    import_ledger = partial(
        staging.import_tables, warehouse, extracts, [schemas.LOAD_LEDGER]
    )
    folder, _ = run_concurrently(spark, extracts.drop_folder, import_ledger)
    staging.stage_files(warehouse, folder)
    return warehouse.read(schemas.LOAD_LEDGER)


def pending_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the drop folder with its feed, date, status and, if pending, load order."""
    extracts = Extracts(spark, data_dir)
    listing = extracts.read(FEED_FILES).select(
        "file_path", F.length("file_bytes").cast("bigint").alias("size_bytes")
    )
    return feeds.with_load_order(
        feeds.with_status(listing, extracts.read(schemas.LOAD_LEDGER))
    )


def _stage(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    staging.stage_files(warehouse, Extracts(spark, data_dir).drop_folder(), [feed])
    return warehouse


def _nightly_report(
    spark: SparkSession, data_dir: str, run_date: date, preset: Preset
) -> DataFrame:
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    prior_run_tables = [*(feed.staging for feed in feeds.FEEDS), schemas.LOAD_LEDGER]
    import_prior_tables = partial(
        staging.import_tables, warehouse, extracts, prior_run_tables
    )
    folder, _ = run_concurrently(spark, extracts.drop_folder, import_prior_tables)
    run_nightly(spark, folder.uri, warehouse.location, run_date, extracts, preset)
    return warehouse.read(schemas.FRAUD_REPORT)
