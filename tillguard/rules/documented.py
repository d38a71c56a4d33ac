"""The documented edition of the fraud rules. Expects unique transaction IDs and flags each at most once per rule.

* passport: the owner's passport is expired or blacklisted on the transaction date.
* contract: the contract for the card's own account has expired or has no end date.
* city: the card was used in another city within the preceding time window.
* probing: a successful transaction ends a rapid series of declines with decreasing amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.amounts import amount_value
from tillguard.functions.times import to_business_day
from tillguard.operators.dimensions import with_owner
from tillguard.operators.history import with_city
from tillguard.operators.key_sets import KeySet
from tillguard.operators.timelines import Timelines, previous
from tillguard.rules import definitions as rule
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RULE_CODES, RuleSettings
from tillguard.schemas import HIT_KEY_COLUMNS, REPORT_COLUMNS


def invalid_passport(facts_df: DataFrame, owners: DataFrame) -> DataFrame:
    """Return facts whose owner's passport is ``blacklisted`` or ``expired``. ``owners`` must include ``listed_from``."""
    with_owner_df = with_owner(facts_df.filter("transaction_date IS NOT NULL"), owners)
    with_flags_df = with_owner_df.withColumns(
        {
            "blacklisted": rule.blacklisted(to_business_day()),
            "expired": rule.passport_expired(to_business_day()),
        }
    )
    return with_flags_df.filter("blacklisted OR expired")


def expired_contract(facts_df: DataFrame, owners: DataFrame) -> DataFrame:
    """Return transactions made while the contract for the card's own account was invalid."""
    return with_owner(facts_df.filter("transaction_date IS NOT NULL"), owners).filter(
        rule.contract_invalid(to_business_day())
    )


def city_change(
    facts_df: DataFrame,
    terminal_history: DataFrame,
    timelines: Timelines,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return facts whose card was recently used in another city, with their ``city`` and ``earlier_count``."""
    with_city_df = with_city(facts_df, terminal_history).filter("city IS NOT NULL")
    return timelines.annotate(with_city_df, rule.other_city_counts(settings)).filter(
        "earlier_count > 0"
    )


def probing_chain(
    facts_df: DataFrame, timelines: Timelines, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the final success of each probing chain, with ``first_dt``, ``first_amount`` and ``final_amount``."""
    lagged_df = timelines.annotate(
        facts_df.withColumn("amount_value", amount_value()),
        rule.chain_predecessors(settings),
    )
    num_declines = settings.chain_length - 1
    return lagged_df.filter(rule.ends_chain(settings)).select(
        *facts_df.columns,
        F.col("amount_value").alias("final_amount"),
        F.col(previous("transaction_date", num_declines)).alias("first_dt"),
        F.col(previous("amount_value", num_declines)).alias("first_amount"),
    )


def flag(rule_code: str) -> str:
    """Return the name of the flag column that :func:`judge` adds for a rule."""
    return f"{rule_code}_hit"


def is_flagged() -> Column:
    """Return whether any rule flag is set on an evaluated fact."""
    return F.expr(" OR ".join(map(flag, RULE_CODES)))


def judge(bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return every fact with its ``amount_value``, ``city``, owner and one boolean flag per rule.

    All four rules share one scan, one shuffle by card and one join to the owners. Facts without an owner
    or a timestamp are kept but never flagged. If only the flags and owners of the hits are needed, pass
    the result of :meth:`Bank.screened`.
    """

    def evaluate_sequence_rules(facts_df: DataFrame) -> DataFrame:
        enriched_df = with_city(facts_df, bank.terminal_history).withColumn(
            "amount_value", amount_value()
        )
        measures = (rule.chain_predecessors(settings), rule.other_city_counts(settings))
        sequence_flags = {
            "changes_city": F.col("earlier_count") > 0,
            "ends_probing": rule.ends_chain(settings),
        }
        return bank.timelines.annotate(
            enriched_df, *measures, keep_unplaced=True
        ).withColumns(sequence_flags)

    rule_conditions = {
        "passport": rule.blacklisted(to_business_day())
        | rule.passport_expired(to_business_day()),
        "contract": rule.contract_invalid(to_business_day()),
        "city": F.col("changes_city"),
        "probing": F.col("ends_probing"),
    }
    is_eligible = F.expr("client_id IS NOT NULL AND transaction_date IS NOT NULL")
    flag_columns = [
        (is_eligible & condition).eqNullSafe(True).alias(flag(code))
        for code, condition in rule_conditions.items()
    ]
    with_owner_df = with_owner(
        bank.with_sequence_verdicts(evaluate_sequence_rules), bank.owners, "left"
    )
    return with_owner_df.select(
        *bank.facts.columns,
        "city",
        "amount_value",
        "client_id",
        "passport",
        "fio",
        "phone",
        *flag_columns,
    )


def with_rule_flags(bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Add only the flags from :func:`judge` to every fact, so most facts can skip the city and owner joins."""
    screened_bank = bank.screened(settings.reach)
    flag_columns = list(map(flag, RULE_CODES))
    evaluated_df = judge(screened_bank, settings)
    if screened_bank is bank:
        return evaluated_df.select(*bank.facts.columns, *flag_columns)
    flagged_keys = KeySet(
        evaluated_df.filter(is_flagged()).select("transaction_id", *flag_columns),
        ["transaction_id"],
    )
    return flagged_keys.beside(bank.facts).fillna(False, flag_columns)


def hits(evaluated_df: DataFrame) -> DataFrame:
    """Return one row per fact and triggered rule, with the ``rule_code`` and the timestamp as ``event_dt``."""
    matched_codes_sql = ", ".join(
        f"if({flag(code)}, '{code}', NULL)" for code in RULE_CODES
    )
    return (
        evaluated_df.filter(is_flagged())
        .withColumn("rule_code", F.expr(f"explode(array({matched_codes_sql}))"))
        .filter("rule_code IS NOT NULL")
        .withColumnRenamed("transaction_date", "event_dt")
    )


def report_rows(bank: Bank, settings: RuleSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the hits for all four rules, projected to the report columns."""
    labelled_df = hits(judge(bank.screened(settings.reach), settings)).withColumn(
        "event_type", rule.event_type()
    )
    return labelled_df.select(*HIT_KEY_COLUMNS, *REPORT_COLUMNS)
