"""Streaming job that loads the fact table and applies all four documented rules."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import Warehouse
from tillguard.streaming.inbox import Inbox
from tillguard.streaming.loads import follow_deliveries
from tillguard.streaming.monitors import LIVE_REPORT, update_live_report


def run_live_report(
    spark: SparkSession,
    input_folder: str,
    warehouse_location: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    every: str | None = None,
    strict: bool = False,
) -> StreamingQuery:
    """Start a stream that ingests transactions from an inbox and keeps the live fraud report up to date.

    The dimensions, terminal history and blacklist are a snapshot of the warehouse taken when the stream starts.
    """
    warehouse = Warehouse(spark, warehouse_location, strict)
    monitor = partial(
        update_live_report, bank=Bank.stored(warehouse, cut=False), settings=settings
    )
    return follow_deliveries(
        warehouse, Inbox(spark, input_folder), monitors=[monitor], every=every
    )


def read_live_report(warehouse: Warehouse) -> DataFrame:
    """Return the current live report, with one row per rule and flagged transaction."""
    return ChangeLogTable(warehouse, LIVE_REPORT).read().drop("card_num")
