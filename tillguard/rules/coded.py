"""The coded edition of the rules, for banks whose past reports were generated with it.

* passport: the owner's passport is blacklisted on the transaction's business day. Expiry is not checked.
* contract: any of the owner's accounts has expired or has no end date.
* city: one row for each earlier transaction on the card in another city within the time window.
* probing: a successful transaction immediately follows one declined transaction for a larger amount.

Rows are keyed by client and timestamp rather than by transaction, so a client's hits with the same timestamp
are deduplicated for every rule except the city rule.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.amounts import parse_exact_amount
from tillguard.functions.times import to_business_day
from tillguard.operators.dimensions import with_owner
from tillguard.operators.history import with_city
from tillguard.operators.keys import repeat_rows
from tillguard.operators.timelines import Predecessors, Timelines
from tillguard.rules import definitions as rule
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.schemas import HIT_KEY_COLUMNS, REPORT_COLUMNS
from tillguard.scratch import materialize_with_metrics

_DEDUP_COLUMNS = ("rule_code", "transaction_date", "passport", "fio", "phone")


def blacklisted_passport(facts_df: DataFrame, owners: DataFrame) -> DataFrame:
    """Return report rows for the passport rule. ``owners`` must include the ``listed_from`` column."""
    return _distinct_report_rows(
        with_owner(facts_df, owners).filter(rule.blacklisted(to_business_day())),
        "passport",
    )


def invalid_contract(
    facts_df: DataFrame, owners: DataFrame, accounts_df: DataFrame
) -> DataFrame:
    """Return report rows for the contract rule."""
    with_owner_df = with_owner(
        facts_df, rule.with_earliest_contract_end(owners, accounts_df)
    )
    return _distinct_report_rows(
        with_owner_df.filter(_any_contract_invalid()), "contract"
    )


def different_cities(
    facts_df: DataFrame,
    owners: DataFrame,
    terminal_history: DataFrame,
    timelines: Timelines,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return report rows for the city rule, counting earlier transactions without a pairwise self-join."""
    with_city_df = with_city(
        _with_duplicate_count(facts_df, timelines), terminal_history
    ).filter("city IS NOT NULL")
    hits_df = timelines.annotate(
        with_city_df, rule.other_city_counts(settings, "copies")
    ).filter("earlier_count > 0")
    counts_df = with_owner(hits_df, owners).withColumns(
        {"rule_code": F.lit("city"), "times": _city_pair_count()}
    )
    return _expand_counted_rows(_to_report_rows(counts_df, "times"))


def amount_probing(
    facts_df: DataFrame,
    owners: DataFrame,
    timelines: Timelines,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return report rows for the probing rule."""
    with_amount_df = _with_duplicate_count(facts_df, timelines).withColumn(
        "amount_value", parse_exact_amount()
    )
    hits_df = timelines.annotate(with_amount_df, _previous_operation(settings)).filter(
        _follows_larger_decline(settings)
    )
    return _distinct_report_rows(with_owner(hits_df, owners), "probing")


def counted_rows(bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Evaluate all four rules in one pass and return distinct report rows with occurrence counts in ``times``."""
    bank = bank.screened(settings.reach)

    def evaluate_sequence_rules(facts_df: DataFrame) -> DataFrame:
        with_city_df = with_city(
            _with_duplicate_count(facts_df, bank.timelines), bank.terminal_history
        )
        with_amount_df = with_city_df.withColumn("amount_value", parse_exact_amount())
        measures = (
            _previous_operation(settings),
            rule.other_city_counts(settings, "copies"),
        )
        flag_columns = {
            "changes_city": F.col("earlier_count") > 0,
            "ends_probing": _follows_larger_decline(settings),
        }
        return bank.timelines.annotate(
            with_amount_df, *measures, keep_unplaced=True
        ).withColumns(flag_columns)

    rule_conditions = {
        "passport": rule.blacklisted(to_business_day()),
        "contract": _any_contract_invalid(),
        "city": F.col("changes_city"),
        "probing": F.col("ends_probing"),
    }
    rule_codes = F.array(
        *(F.when(condition, code) for code, condition in rule_conditions.items())
    )
    return (
        with_owner(
            bank.with_sequence_verdicts(evaluate_sequence_rules),
            rule.with_earliest_contract_end(bank.owners, bank.accounts),
        )
        .withColumn("rule_code", F.explode(rule_codes))
        .filter("rule_code IS NOT NULL")
        .groupBy(*_DEDUP_COLUMNS)
        .agg(
            F.when(F.col("rule_code") == "city", F.sum(_city_pair_count()))
            .otherwise(1)
            .alias("times")
        )
        .transform(_to_report_rows, "times")
    )


def report_rows(bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the combined report rows for all four rules."""
    return _expand_counted_rows(counted_rows(bank, settings))


def _expand_counted_rows(counts_df: DataFrame) -> DataFrame:
    counts_df, metrics = materialize_with_metrics(
        counts_df, "counted-rows", most=F.max("times")
    )
    return repeat_rows(counts_df, "times", metrics["most"] or 0)


def _with_duplicate_count(facts_df: DataFrame, timelines: Timelines) -> DataFrame:
    """Add a ``copies`` column, collapsing duplicate facts only when there is timestamp skew.

    Identical rows cannot be split by a partition boundary, so they are aggregated instead.
    """
    if timelines.tie_cuts:
        return facts_df.groupBy(*facts_df.columns).agg(F.count("*").alias("copies"))
    return facts_df.withColumn("copies", F.lit(1))


def _any_contract_invalid() -> Column:
    return rule.contract_invalid(to_business_day(), "weakest_valid_to")


def _city_pair_count() -> Column:
    return F.col("earlier_count") * F.col("copies")


def _previous_operation(settings: RuleSettings) -> Predecessors:
    # Transaction IDs may not be unique here, so extra sort columns are needed to break timestamp ties.
    return rule.chain_predecessors(
        replace(settings, chain_length=2), then_by=("amount", "oper_result")
    )


def _follows_larger_decline(settings: RuleSettings) -> Column:
    return rule.ends_chain(replace(settings, chain_length=2))


def _distinct_report_rows(hits_df: DataFrame, rule_code: str) -> DataFrame:
    return _to_report_rows(
        hits_df.withColumn("rule_code", F.lit(rule_code))
        .select(*_DEDUP_COLUMNS)
        .distinct()
    )


def _to_report_rows(rows: DataFrame, *extra: str) -> DataFrame:
    event_columns = {
        "event_dt": F.col("transaction_date"),
        "event_type": rule.event_type(),
    }
    null_id_column = {"transaction_id": F.lit(None).cast("string")}
    return rows.withColumns(event_columns | null_id_column).select(
        *HIT_KEY_COLUMNS, *REPORT_COLUMNS, *extra
    )
