"""Daily message and decline counts per terminal, computed on the raw stream to detect failing terminals early."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard.analytics.measures import count_declines
from tillguard.functions.times import to_business_day
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.schemas import STG_TRANSACTIONS, TableSpec
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import Warehouse
from tillguard.streaming.inbox import Inbox, start

DECLINE_RATES = TableSpec(
    "agg_terminal_declines",
    {
        "terminal": "string",
        "event_day": "date",
        "messages": "bigint",
        "declines": "bigint",
        "decline_share": "double",
        "last_seen": "timestamp_ntz",
    },
    key=("terminal", "event_day"),
)


def decline_rates(
    messages: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count messages and declines per terminal and day, including duplicates. Supports streaming and batch input."""
    return (
        messages.filter("terminal IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy("terminal", to_business_day().alias("event_day"))
        .agg(
            F.count("*").alias("messages"),
            count_declines(settings),
            F.max("transaction_date").alias("last_seen"),
        )
        .withColumn("decline_share", F.expr("declines / messages"))
    )


def follow_decline_rates(
    warehouse: Warehouse,
    inbox: Inbox,
    every: str | None = None,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Start a stream that keeps the stored decline rates up to date.

    The state is one small row per terminal and day, so it fits in Spark's state store. Each micro-batch
    contains the updated totals for the changed rows, which makes the upsert idempotent.
    """
    table = ChangeLogTable(warehouse, DECLINE_RATES)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df)

    return start(
        decline_rates(inbox.stream(STG_TRANSACTIONS), settings),
        warehouse,
        DECLINE_RATES.name,
        upsert_batch,
        every,
    )
