"""Streaming jobs that replay past deliveries from the extracts. Each returns its table once all input is processed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.operators.dimensions import DIMENSIONS
from tillguard.operators.facts import build_blacklist_entries
from tillguard.plans.loading import STAGING_TABLE_BY_TARGET
from tillguard.queries.inputs import Extracts, create_temp_warehouse
from tillguard.schemas import TableSpec
from tillguard.scratch import materialize, create_scratch_path
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import Warehouse, Write
from tillguard.streaming import monitors
from tillguard.streaming.inbox import Inbox
from tillguard.streaming.loads import Monitor, follow_deliveries, watch_drop_folder
from tillguard.streaming.replay import replay
from tillguard.streaming.report import read_live_report, run_live_report
from tillguard.streaming.traffic import DECLINE_RATES, follow_decline_rates


def stream_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch the drop folder and stage each transaction file exactly once."""
    warehouse = create_temp_warehouse(spark)
    watch_drop_folder(
        warehouse, Extracts(spark, data_dir).drop_folder()
    ).awaitTermination()
    return warehouse.read(schemas.STG_TRANSACTIONS).select(
        "file_path", "file_date", *schemas.TRANSACTION_COLUMNS
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table incrementally, dropping duplicates regardless of how late they arrive."""
    return (
        _replay_stream(Extracts(spark, data_dir))
        .read(schemas.FACT_TRANSACTIONS)
        .drop("transaction_day")
    )


def stream_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge terminal snapshots into the SCD Type 2 history as they arrive."""
    return _replay_stream(
        Extracts(spark, data_dir), tables=[schemas.DIM_TERMINALS]
    ).read(schemas.DIM_TERMINALS)


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on incoming transactions with an expired passport or invalid contract."""
    extracts = Extracts(spark, data_dir)
    monitor = partial(
        monitors.alert_on_documents, owners=materialize(extracts.owners, "owners")
    )
    return _replay_stream(extracts, monitor).read(monitors.DOCUMENT_ALERTS)


def stream_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming transactions and blacklist entries so that backdated entries also flag earlier transactions."""
    extracts = Extracts(spark, data_dir)
    monitor = partial(
        monitors.alert_on_blacklist, owners=materialize(extracts.owners, "owners")
    )
    fact_tables = [schemas.FACT_TRANSACTIONS, schemas.FACT_BLACKLIST]
    return _replay_stream(extracts, monitor, tables=fact_tables).read(
        monitors.BLACKLIST_ALERTS
    )


def stream_city_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a card is used in two cities within an hour, including across deliveries."""
    extracts = Extracts(spark, data_dir)
    history = materialize(extracts.terminal_history, "terminal-history")
    monitor = partial(monitors.alert_on_city_changes, terminal_history=history)
    return ChangeLogTable(
        _replay_stream(extracts, monitor), monitors.CITY_ALERTS
    ).read()


def stream_probing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three declines with decreasing amounts followed by a success, even if rows arrive out of order."""
    return ChangeLogTable(
        _replay_stream(Extracts(spark, data_dir), monitors.alert_on_probing),
        monitors.PROBING_ALERTS,
    ).read()


def stream_card_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards with more than three transactions in a 20-minute sliding window."""
    return ChangeLogTable(
        _replay_stream(Extracts(spark, data_dir), monitors.count_bursts),
        monitors.CARD_BURSTS,
    ).read()


def stream_terminal_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily message and decline counts per terminal."""
    warehouse = create_temp_warehouse(spark)
    inbox = _create_temp_inbox(spark)
    staged = {schemas.STG_TRANSACTIONS: Extracts(spark, data_dir).transactions}
    replay(inbox, staged, partial(follow_decline_rates, warehouse, inbox))
    return ChangeLogTable(warehouse, DECLINE_RATES).read()


def stream_fraud_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fact load and all four documented rules continuously, keeping the fraud report up to date."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    inbox = _create_temp_inbox(spark)
    warehouse.write(
        *(
            Write(dimension.stored, extracts.dimension(dimension))
            for dimension in DIMENSIONS
        ),
        Write(schemas.DIM_TERMINALS, extracts.terminal_history),
        Write(schemas.FACT_BLACKLIST, build_blacklist_entries(extracts.blacklist)),
    )
    staged = {schemas.STG_TRANSACTIONS: extracts.transactions}
    replay(
        inbox,
        staged,
        partial(run_live_report, spark, inbox.location, warehouse.location),
    )
    return read_live_report(warehouse)


def _create_temp_inbox(spark: SparkSession) -> Inbox:
    return Inbox(spark, create_scratch_path(spark, "inbox"))


def _replay_stream(
    extracts: Extracts,
    *stream_monitors: Monitor,
    tables: Sequence[TableSpec] = (schemas.FACT_TRANSACTIONS,),
) -> Warehouse:
    warehouse = create_temp_warehouse(extracts.spark)
    inbox = _create_temp_inbox(extracts.spark)
    staged = {
        STAGING_TABLE_BY_TARGET[table]: extracts.read(STAGING_TABLE_BY_TARGET[table])
        for table in tables
    }
    replay(
        inbox,
        staged,
        partial(follow_deliveries, warehouse, inbox, tables, stream_monitors),
    )
    return warehouse
