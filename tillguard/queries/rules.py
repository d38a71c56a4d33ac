"""Queries for the individual fraud rules and the combined fraud reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.analytics.hits import count_hits, get_passport_histories
from tillguard.operators.dimensions import ACCOUNTS, with_owner
from tillguard.operators.facts import first_delivery_facts
from tillguard.operators.history import first_seen_versions
from tillguard.plans.presets import CODED, DOCUMENTED, Preset
from tillguard.plans.reporting import (
    extend_report,
    is_reportable,
    rescore,
    write_report,
)
from tillguard.queries.inputs import LAST_DELIVERY, Extracts, create_temp_warehouse
from tillguard.rules import coded, documented

_HIT_COLUMNS = ("transaction_id", "transaction_date AS event_dt", "client_id")


def rule_blacklisted_passport(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Coded rule: flag transactions by clients whose passport was blacklisted as of the transaction date."""
    extracts = Extracts(spark, data_dir)
    facts = extracts.repeats.facts(first_delivery_facts)
    return _to_dated_report(
        coded.blacklisted_passport(facts, extracts.listed_owners), run_date
    )


def rule_invalid_contract(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Coded rule: flag transactions by clients with an invalid contract on any of their accounts."""
    extracts = Extracts(spark, data_dir)
    facts = extracts.repeats.facts(first_delivery_facts)
    return _to_dated_report(
        coded.invalid_contract(facts, extracts.owners, extracts.dimension(ACCOUNTS)),
        run_date,
    )


def rule_different_cities(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Coded rule: flag a transaction once for each use of its card in another city in the preceding hour."""
    extracts = Extracts(spark, data_dir)
    facts = extracts.repeats.facts(first_delivery_facts)
    terminals = first_seen_versions(extracts.snapshots)
    return _to_dated_report(
        coded.different_cities(facts, extracts.owners, terminals, extracts.timelines),
        run_date,
    )


def rule_amount_probing(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Coded rule: flag a success that directly follows a decline for a larger amount within 20 minutes."""
    extracts = Extracts(spark, data_dir)
    facts = extracts.repeats.facts(first_delivery_facts)
    return _to_dated_report(
        coded.amount_probing(facts, extracts.owners, extracts.timelines), run_date
    )


def fraud_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows per coded rule and in total."""
    return count_hits(
        coded.counted_rows(Extracts(spark, data_dir).bank(CODED)).filter(
            is_reportable()
        )
    )


def fraud_report(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Run the coded rules once and return the stored report."""
    return _stored_report(Extracts(spark, data_dir), run_date, CODED).drop(
        *schemas.HIT_KEY_COLUMNS
    )


def flag_bad_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented rule: flag transactions made with an expired or blacklisted passport."""
    extracts = Extracts(spark, data_dir)
    return documented.invalid_passport(
        extracts.facts, extracts.listed_owners
    ).selectExpr(*_HIT_COLUMNS, "blacklisted", "expired")


def flag_expired_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented rule: flag transactions on a card whose own contract has expired or has no end date."""
    extracts = Extracts(spark, data_dir)
    return documented.expired_contract(extracts.facts, extracts.owners).selectExpr(
        *_HIT_COLUMNS, "account_num", "valid_to"
    )


def flag_city_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented rule: flag transactions whose card was used in another city in the preceding hour."""
    extracts = Extracts(spark, data_dir)
    flagged = documented.city_change(
        extracts.facts, extracts.terminal_history, extracts.timelines
    )
    return with_owner(flagged, extracts.owners).selectExpr(
        *_HIT_COLUMNS, "city", "earlier_count"
    )


def flag_probing_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documented rule: flag a success after three declines with decreasing amounts, all four within 20 minutes."""
    extracts = Extracts(spark, data_dir)
    flagged = documented.probing_chain(extracts.facts, extracts.timelines)
    return with_owner(flagged, extracts.owners).selectExpr(
        *_HIT_COLUMNS, "final_amount", "first_dt", "first_amount"
    )


def fraud_report_documented(
    spark: SparkSession, data_dir: str, run_date: date = LAST_DELIVERY
) -> DataFrame:
    """Run the documented rules once and return the stored report."""
    return _stored_report(Extracts(spark, data_dir), run_date, DOCUMENTED)


def fraud_report_incremental(
    spark: SparkSession,
    data_dir: str,
    last_run: date = LAST_DELIVERY,
    num_runs: int = 3,
) -> DataFrame:
    """Return the stored report after several nightly runs, each appending only newly detected hits."""
    bank = Extracts(spark, data_dir).reusable_bank()
    warehouse = create_temp_warehouse(spark)
    for days_back in reversed(range(num_runs)):
        extend_report(warehouse, bank, last_run - timedelta(days=days_back))
    return warehouse.read(schemas.FRAUD_REPORT)


def rescore_after_delivery(
    spark: SparkSession, data_dir: str, delivery_date: date = LAST_DELIVERY
) -> DataFrame:
    """Return the hits added or withdrawn by deliveries on or after ``delivery_date``, relative to the day before."""
    bank = Extracts(spark, data_dir).reusable_bank()
    warehouse = create_temp_warehouse(spark)
    rescore(warehouse, bank, delivery_date - timedelta(days=1))
    changes = rescore(
        warehouse, bank, max(bank.last_delivery() or delivery_date, delivery_date)
    )
    change_type = "if(withdrawn, 'withdrawn', 'added') AS change_type"
    return changes.selectExpr(
        "rule_code", "transaction_id", change_type, "event_dt", "client_id"
    )


def report_lookup_by_passport(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 1),
    last_day: date = LAST_DELIVERY,
) -> DataFrame:
    """Return the numbered hit history of each passport in the blacklist files delivered in the date range."""
    extracts = Extracts(spark, data_dir)
    histories = get_passport_histories(
        _stored_report(extracts, last_day, DOCUMENTED),
        extracts.blacklist,
        first_day,
        last_day,
    )
    return histories.select(
        "rule_code",
        "transaction_id",
        "event_dt",
        "passport",
        "fio",
        "report_dt",
        "hit_number",
    )


def _to_dated_report(rows: DataFrame, run_date: date) -> DataFrame:
    return rows.filter(is_reportable()).select(
        *schemas.REPORT_COLUMNS, F.lit(run_date).alias("report_dt")
    )


def _stored_report(extracts: Extracts, run_date: date, preset: Preset) -> DataFrame:
    warehouse = create_temp_warehouse(extracts.spark)
    write_report(warehouse, extracts.bank(preset), run_date, preset)
    return warehouse.read(schemas.FRAUD_REPORT)
