"""Data quality checks on feed deliveries, for the warehouse operations team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.analytics import deliveries
from tillguard.operators.dimensions import ACCOUNTS, CARDS, CLIENTS
from tillguard.operators.keys import union_all
from tillguard.queries.inputs import Extracts

# Foreign keys linking a transaction to its client and terminal: (table, column, referenced table, referenced key).
FOREIGN_KEYS = {
    "transaction_card": (
        schemas.STG_TRANSACTIONS,
        "card_num",
        schemas.STG_CARDS,
        "card_num",
    ),
    "transaction_terminal": (
        schemas.STG_TRANSACTIONS,
        "terminal",
        schemas.STG_TERMINAL_SNAPSHOTS,
        "terminal_id",
    ),
    "card_account": (schemas.STG_CARDS, "account", schemas.STG_ACCOUNTS, "account"),
    "account_client": (
        schemas.STG_ACCOUNTS,
        "client",
        schemas.STG_CLIENTS,
        "client_id",
    ),
}


def terminal_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, reactivated, changed, unchanged and deleted terminals per snapshot to detect faulty deliveries."""
    return deliveries.count_terminal_changes(Extracts(spark, data_dir).snapshots)


def load_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's staged rows into inserted, skipped and rejected counts."""
    extracts = Extracts(spark, data_dir)
    return deliveries.compute_load_counts(extracts.transactions, extracts.blacklist)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys that silently exclude transactions from the fraud rules."""
    read = Extracts(spark, data_dir).read
    return union_all(
        deliveries.find_orphan_keys(name, read(table), column, read(target), key)
        for name, (table, column, target, key) in FOREIGN_KEYS.items()
    )


def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-delivery counts and amounts of transactions a rule skips due to a missing timestamp, owner or city."""
    extracts = Extracts(spark, data_dir)
    dimensions = map(extracts.dimension, (CARDS, ACCOUNTS, CLIENTS))
    return deliveries.summarize_coverage_gaps(
        extracts.facts, extracts.terminal_history, *dimensions
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions delivered more than once and the columns that differ between their duplicates."""
    return deliveries.find_redeliveries(Extracts(spark, data_dir).transactions)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each business day's completeness after each delivery, to help size the lookback window."""
    return deliveries.profile_arrival_lag(Extracts(spark, data_dir).transactions)


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with no successful load for each branch and feed."""
    return deliveries.find_missing_days(
        Extracts(spark, data_dir).read(schemas.LOAD_LEDGER)
    )
