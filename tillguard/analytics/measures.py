"""Aggregate expressions and DataFrame helpers shared by the analytics modules."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.amounts import sum_amounts
from tillguard.rules.definitions import RuleSettings


def is_decline(settings: RuleSettings, result_col: str = "oper_result") -> Column:
    """Return whether an operation was declined. The result is never null."""
    return F.col(result_col).eqNullSafe(settings.failure)


def operations() -> Column:
    return F.count("*").alias("operations")


def count_declines(settings: RuleSettings) -> Column:
    return F.count_if(is_decline(settings)).alias("declines")


def sum_successful_amounts(settings: RuleSettings) -> Column:
    """Sum ``amount_value`` over successful operations."""
    is_success = F.col("oper_result") == settings.success
    return sum_amounts(F.when(is_success, F.col("amount_value"))).alias(
        "success_amount"
    )


def total(count_col: Column | str) -> Column:
    """Sum a count column, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(count_col), F.lit(0))


def aggregate_to_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of column names to aggregates, in a single pass, even if ``df`` is empty."""
    structs = [
        F.struct(*(expr.alias(name) for name, expr in row_spec.items()))
        for row_spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("results")).select(F.inline("results"))


def resolve_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one ``is_fraud`` label per ``transaction_id`` with a verdict. Any fraud verdict takes precedence."""
    verdicts_df = reviews.filter("transaction_id IS NOT NULL AND is_fraud IS NOT NULL")
    return verdicts_df.groupBy("transaction_id").agg(
        F.bool_or("is_fraud").alias("is_fraud")
    )


def filter_confirmed_fraud(transactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the transactions that an analyst confirmed as fraud."""
    return transactions.join(
        reviews.filter("is_fraud").select("transaction_id"),
        "transaction_id",
        "left_semi",
    )
