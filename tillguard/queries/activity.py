"""Queries for enriched transactions and card usage patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillguard.analytics import activity
from tillguard.functions.amounts import amount_value
from tillguard.operators.dimensions import with_owner
from tillguard.operators.history import ATTRIBUTES, with_city, with_terminal
from tillguard.queries.inputs import Extracts
from tillguard.rules.definitions import DEFAULT_SETTINGS
from tillguard.scratch import materialize


def transactions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that have an owner, with the parsed amount, account, contract end date and client."""
    extracts = Extracts(spark, data_dir)
    owner_columns = (
        "card_num",
        "account_num",
        "valid_to",
        "client_id",
        "fio",
        "passport",
        "phone",
    )
    enriched_df = with_owner(extracts.facts, extracts.owners)
    return enriched_df.select(
        "transaction_id",
        "transaction_date",
        amount_value().alias("amount_value"),
        *owner_columns,
    )


def transactions_with_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its terminal's type, city and address as of the transaction date."""
    extracts = Extracts(spark, data_dir)
    enriched_df = with_terminal(extracts.facts, extracts.terminal_history)
    return enriched_df.select(
        "transaction_id", "transaction_date", "terminal", *ATTRIBUTES
    )


def previous_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the amount, result and time of the previous transaction on the same card."""
    extracts = Extracts(spark, data_dir)
    transaction_columns = (
        "transaction_id",
        "card_num",
        "transaction_date",
        "amount_value",
        "oper_result",
    )
    lagged_df = activity.with_previous_operation(extracts.facts, extracts.timelines)
    return lagged_df.select(
        *transaction_columns, "prev_amount", "prev_result", "prev_date", "gap_minutes"
    )


def operation_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose card has more than three transactions in the trailing 20-minute window."""
    extracts = Extracts(spark, data_dir)
    bursts_df = activity.detect_bursts(extracts.facts, extracts.timelines)
    return bursts_df.selectExpr(
        "transaction_id", "card_num", "transaction_date AS event_dt", "operation_count"
    )


def card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's transactions, starting a new session after more than 20 minutes of inactivity."""
    extracts = Extracts(spark, data_dir)
    return activity.sessionize(extracts.facts, extracts.timelines)


def decline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of three or more consecutive declines on a card, and how each ended."""
    extracts = Extracts(spark, data_dir)
    return activity.find_decline_streaks(extracts.facts, extracts.timelines)


def city_change_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction pairs that match the city rule: same card, different cities, within an hour."""
    extracts = Extracts(spark, data_dir)
    candidates_df = extracts.timelines.without_lone_rows(
        extracts.facts, DEFAULT_SETTINGS.city_window
    )
    enriched_df = with_city(candidates_df, extracts.terminal_history)
    transactions_df = materialize(
        enriched_df.select("transaction_id", "transaction_date", "card_num", "city"),
        "uses",
    )
    return activity.find_cross_city_pairs(transactions_df, DEFAULT_SETTINGS.city_window)


def daily_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate operations, declines and successful turnover by day, city and operation type, with subtotals."""
    extracts = Extracts(spark, data_dir)
    return activity.turnover_rollup(extracts.facts, extracts.terminal_history)
