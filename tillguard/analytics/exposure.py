"""Risk exposure analysis: cards to block, backdated blacklist entries and suspected card-skimming terminals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import (
    filter_confirmed_fraud,
    operations,
    sum_successful_amounts,
)
from tillguard.functions.amounts import amount_value
from tillguard.functions.times import to_business_day, is_within_duration
from tillguard.operators.dimensions import with_owner
from tillguard.operators.keys import lookup_join
from tillguard.rules.definitions import (
    DEFAULT_SETTINGS,
    RuleSettings,
    blacklisted,
    contract_invalid,
    passport_expired,
)


def find_cards_to_block(owners: DataFrame, as_of_date: date) -> DataFrame:
    """Find cards whose use on ``as_of_date`` would violate the passport or contract rule.

    ``owners`` must include a ``listed_from`` column.
    """
    as_of_col = F.lit(as_of_date)
    return owners.select(
        "card_num",
        "account_num",
        "client_id",
        blacklisted(as_of_col).alias("blacklisted"),
        passport_expired(as_of_col).alias("passport_expired"),
        contract_invalid(as_of_col).alias("contract_invalid"),
    ).filter("blacklisted OR passport_expired OR contract_invalid")


def compute_backdated_exposure(
    facts: DataFrame,
    owners: DataFrame,
    staged_blacklist: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Summarize each client's transactions after their passport was blacklisted but before the bank was notified."""
    exposure_periods_df = (
        staged_blacklist.filter("entry_dt IS NOT NULL")
        .groupBy("passport")
        .agg(
            F.min("entry_dt").alias("blind_from"),
            F.min(F.greatest("entry_dt", "file_date")).alias("known_from"),
        )
        .filter("blind_from < known_from")
    )
    return (
        with_owner(facts, lookup_join(owners, exposure_periods_df, "passport"))
        .filter(
            (to_business_day() >= F.col("blind_from"))
            & (to_business_day() < F.col("known_from"))
        )
        .withColumn("amount_value", amount_value())
        .groupBy("client_id")
        .agg(
            operations(),
            F.min("transaction_date").alias("first_dt"),
            F.max("transaction_date").alias("last_dt"),
            sum_successful_amounts(settings),
        )
    )


def find_common_points_of_purchase(
    facts: DataFrame,
    reviews: DataFrame,
    lookback: timedelta = timedelta(hours=168),
    min_victims: int = 3,
) -> DataFrame:
    """Find terminals used by at least ``min_victims`` cards within ``lookback`` before their first confirmed fraud."""
    valid_df = facts.filter("card_num IS NOT NULL AND transaction_date IS NOT NULL")
    victims_df = (
        filter_confirmed_fraud(valid_df, reviews)
        .groupBy("card_num")
        .agg(F.min("transaction_date").alias("first_fraud"))
    )
    in_lookback = F.expr("transaction_date < first_fraud") & is_within_duration(
        "transaction_date", "first_fraud", lookback
    )
    return (
        lookup_join(
            valid_df.filter("terminal IS NOT NULL"), victims_df, "card_num", "left"
        )
        .groupBy("terminal", "card_num")
        .agg(F.bool_or(in_lookback).alias("is_victim"))
        .groupBy("terminal")
        .agg(F.count("*").alias("cards"), F.count_if("is_victim").alias("victim_cards"))
        .filter(F.col("victim_cards") >= min_victims)
        .withColumn("victim_share", F.expr("victim_cards / cards"))
    )
