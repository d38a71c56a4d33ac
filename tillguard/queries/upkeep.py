"""Maintenance jobs for a populated warehouse. Each query first loads a warehouse from the extracts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.analytics import changes, feedback
from tillguard.operators.keys import union_all
from tillguard.plans import corrections, loading, review, staging
from tillguard.plans.nightly import run_nightly
from tillguard.plans.presets import CODED, DOCUMENTED, Preset
from tillguard.plans.reporting import update_report
from tillguard.queries.ingestion import RUN_DATE
from tillguard.queries.inputs import LAST_DELIVERY, Extracts, create_temp_warehouse
from tillguard.scratch import create_scratch_path
from tillguard.session import run_concurrently
from tillguard.sources import feeds
from tillguard.sources.extracts import FEED_ARRIVALS
from tillguard.sources.tables import Warehouse


def nightly_run_row_changes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job with the coded rules and count added and removed rows by table and entity."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    import_ledger = partial(
        staging.import_tables, warehouse, extracts, [schemas.LOAD_LEDGER]
    )
    folder, *_ = run_concurrently(
        spark,
        extracts.drop_folder,
        import_ledger,
        partial(_run_initial_load, warehouse, extracts, CODED),
    )
    tables = [*schemas.WAREHOUSE_TABLES, schemas.FRAUD_REPORT]
    snapshot = warehouse.as_it_is(tables)
    run_nightly(
        spark, folder.uri, warehouse.location, run_date, extracts.later_source(), CODED
    )
    return union_all(
        run_concurrently(
            spark, *(partial(changes.changes_by_key, snapshot, spec) for spec in tables)
        )
    )


def report_after_client_change(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Apply client, account and card updates and return the report, including new hits on past dates."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    _run_initial_load(warehouse, extracts, DOCUMENTED)
    corrections.apply_source_changes(warehouse, extracts.later_source(), run_date)
    return warehouse.read(schemas.FRAUD_REPORT)


def late_terminal_workbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections that late-arriving workbooks make to a terminal history built without them."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    import_terminals = partial(
        staging.import_tables, warehouse, extracts, [feeds.TERMINALS.staging]
    )
    folder, _ = run_concurrently(spark, extracts.drop_folder, import_terminals)
    on_time_files = folder.listing().join(
        feeds.late_files(extracts.read(FEED_ARRIVALS)), "file_path", "left_anti"
    )
    staging.stage_files(warehouse, folder, [feeds.TERMINALS], listing=on_time_files)
    loading.load_staged_snapshots(warehouse)
    snapshot = warehouse.as_it_is([schemas.DIM_TERMINALS])
    staging.stage_files(warehouse, folder, [feeds.TERMINALS])
    loading.load_staged_snapshots(warehouse)
    return changes.classify_version_repairs(snapshot)


def back_out_delivery(
    spark: SparkSession, data_dir: str, delivery_date: date = date(2024, 3, 20)
) -> DataFrame:
    """Roll back one day's delivery and return the facts, terminal versions and report rows removed or added."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    staging.import_tables(warehouse, extracts, schemas.INPUT_TABLES)
    _run_initial_load(warehouse, None, DOCUMENTED)
    tables = [
        schemas.FACT_TRANSACTIONS,
        schemas.FACT_BLACKLIST,
        schemas.DIM_TERMINALS,
        schemas.FRAUD_REPORT,
    ]
    snapshot = warehouse.as_it_is(tables)
    corrections.back_out_delivery(warehouse, delivery_date)
    return union_all(changes.get_changed_rows(snapshot, spec) for spec in tables)


def analyst_review_queue(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_DELIVERY,
    num_runs: int = 3,
) -> DataFrame:
    """Return the review queue after several nightly runs, all scored by one model trained before the first run."""
    return _build_warehouse_with_review_queue(
        spark, Extracts(spark, data_dir), last_run, num_runs
    ).read(schemas.REVIEW_QUEUE)


def review_queue_feedback(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_DELIVERY,
    num_runs: int = 3,
) -> DataFrame:
    """Count analyst-confirmed facts per nightly run, comparing the review queue with the rest of the delivery."""
    extracts = Extracts(spark, data_dir)
    warehouse = _build_warehouse_with_review_queue(spark, extracts, last_run, num_runs)
    queue = warehouse.read(schemas.REVIEW_QUEUE)
    facts = warehouse.read(schemas.FACT_TRANSACTIONS)
    return feedback.summarize_queue_feedback(queue, facts, extracts.reviews)


def _build_warehouse_with_review_queue(
    spark: SparkSession, extracts: Extracts, last_run: date, num_runs: int
) -> Warehouse:
    warehouse = create_temp_warehouse(spark)
    run_dates = [
        last_run - timedelta(days=days_back) for days_back in reversed(range(num_runs))
    ]
    loading.load_warehouse(warehouse, DOCUMENTED, extracts)
    model_path = create_scratch_path(spark, "review-model")
    review.train_review_model(warehouse, extracts.reviews, run_dates[0], model_path)
    for run_date in run_dates:
        review.queue_for_review(spark, model_path, warehouse.location, run_date)
    return warehouse


def _run_initial_load(
    warehouse: Warehouse, extracts: Extracts | None, preset: Preset
) -> None:
    loading.load_warehouse(warehouse, preset, extracts)
    update_report(warehouse, LAST_DELIVERY, preset)
