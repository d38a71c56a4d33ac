"""Fraud desk queries: rule hit summaries, rule performance and fraud exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillguard.analytics import backtests, exposure, hits
from tillguard.plans.reporting import is_reportable
from tillguard.queries.inputs import Extracts
from tillguard.rules import coded, documented
from tillguard.rules.definitions import DEFAULT_SETTINGS


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged transactions and clients, and sum the successful amounts, per day and rule."""
    return hits.summarize_daily_hits(_evaluate_documented_rules(spark, data_dir))


def fraud_client_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rule hits into one case per flagged client, including the total successful amount."""
    return hits.build_client_cases(_evaluate_documented_rules(spark, data_dir))


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits shared by each pair of rules and the hits exclusive to each rule."""
    return hits.compute_rule_overlap(_evaluate_documented_rules(spark, data_dir))


def riskiest_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals in each city by share of flagged transactions."""
    return hits.rank_terminals_by_risk(_evaluate_documented_rules(spark, data_dir))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against analyst labels, for each rule and for all rules combined."""
    extracts = Extracts(spark, data_dir)
    return hits.compute_precision_recall(
        documented.with_rule_flags(extracts.bank()), extracts.reviews
    )


def rule_set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the coded and documented reports, for review before switching rule sets."""
    coded_bank, documented_bank = Extracts(spark, data_dir).screened_banks(
        DEFAULT_SETTINGS.reach
    )
    return hits.diff_reports(
        coded.counted_rows(coded_bank).filter(is_reportable()),
        documented.report_rows(documented_bank).filter(is_reportable()),
    )


def city_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the city rule would raise for each of five time windows."""
    extracts = Extracts(spark, data_dir)
    return backtests.city_window_sweep(
        extracts.facts, extracts.terminal_history, extracts.timelines
    )


def probing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the probing rule would raise across four chain lengths and four time windows."""
    extracts = Extracts(spark, data_dir)
    return backtests.probing_threshold_sweep(extracts.facts, extracts.timelines)


def cards_to_block(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 30)
) -> DataFrame:
    """Return the cards that would violate the passport or contract rule if used on the given day."""
    return exposure.find_cards_to_block(Extracts(spark, data_dir).listed_owners, day)


def backdated_blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize client transactions between a passport blacklist entry's effective date and its delivery date."""
    extracts = Extracts(spark, data_dir)
    return exposure.compute_backdated_exposure(
        extracts.facts, extracts.owners, extracts.blacklist
    )


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals that several cards used in the week before their first confirmed fraud."""
    extracts = Extracts(spark, data_dir)
    return exposure.find_common_points_of_purchase(extracts.facts, extracts.reviews)


def _evaluate_documented_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return documented.judge(Extracts(spark, data_dir).bank())
