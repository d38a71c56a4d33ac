"""Incremental rescoring: re-evaluate only the transactions that a change may have affected."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions.times import to_business_day, to_interval
from tillguard.operators.key_sets import KeySet
from tillguard.operators.keys import union_all
from tillguard.rules import documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import RuleSettings, with_blacklist_start_date
from tillguard.scratch import materialize
from tillguard.session import run_concurrently

# The only terminal version columns that affect the results of the documented rules.
_TERMINAL_VERSION_COLUMNS = (
    "terminal_id",
    "terminal_city",
    "effective_from",
    "deleted_flg",
)
_EARLIEST_DAY = "DATE '0001-01-01'"


@dataclass(frozen=True)
class LastRun:
    """The bank data as of the last run, and the facts added or removed since. ``bank.facts`` is not used."""

    bank: Bank
    new_facts: DataFrame

    @classmethod
    def on(cls, run_date: date, bank: Bank) -> LastRun:
        """Build the state of a run that processed all deliveries dated on or before ``run_date``."""
        return cls(
            bank.as_of(run_date),
            bank.facts.filter(F.col("create_dt") > F.lit(run_date)),
        )

    def sharing_holders(self, current_bank: Bank) -> tuple[LastRun, Bank]:
        """Return this run and ``current_bank``, sharing one materialized cardholder join if their plans match."""
        if not self.bank.holders.sameSemantics(current_bank.holders):
            return self, current_bank
        holders_df = materialize(current_bank.holders, "holders")
        return replace(self, bank=replace(self.bank, holders=holders_df)), replace(
            current_bank, holders=holders_df
        )

    def touched_facts(self, current_bank: Bank) -> DataFrame:
        """Return the card and timestamp of facts that are new or affected by an owner or terminal location change.

        Historical facts are read only if there is such a change, and only from the earliest affected date.
        """
        changes_by_column = {
            "card_num": _changed_cards(*_owners_to_compare(self.bank, current_bank)),
            "terminal": _changed_terminals(
                self.bank.terminal_history, current_bank.terminal_history
            ),
        }
        earliest_change = F.min("changed_from").cast("string")
        key_set_builders = (
            partial(KeySet, keys_df, [column], since=earliest_change)
            for column, keys_df in changes_by_column.items()
        )
        affected_dfs = [self.new_facts]
        for key_set in run_concurrently(
            current_bank.facts.sparkSession, *key_set_builders
        ):
            if key_set.size:
                recent_df = current_bank.facts.filter(
                    f"transaction_day >= DATE '{key_set.measured['since']}'"
                )
                affected_dfs.append(
                    key_set.matches(
                        recent_df, F.expr("transaction_day >= changed_from")
                    )
                )
        return union_all(
            df.select("card_num", "transaction_date") for df in affected_dfs
        )


class Scope:
    """The per-card time ranges in which the facts in ``changed_df`` may alter rule results.

    A fact affects results up to ``reach`` after it, and each of those needs a lookback of ``reach``.
    Ranges are tracked per card and day, so a late-arriving row reprocesses its own day, not every day since.
    """

    def __init__(self, changed_df: DataFrame, reach: timedelta):
        self._reach = to_interval(reach)
        event_time = F.col("transaction_date")
        affected_days = F.sequence(
            (event_time - self._reach).cast("date"),
            (event_time + self._reach).cast("date"),
        )
        ranges_df = (
            changed_df.select(
                "card_num", F.explode(affected_days).alias("_day"), event_time
            )
            .groupBy("card_num", "_day")
            .agg(F.min(event_time).alias("_first"), F.max(event_time).alias("_last"))
        )
        self._stretches = KeySet(
            ranges_df, ["card_num", "_day"], days=F.collect_set(F.unix_date("_day"))
        )
        self._days = sorted(self._stretches.measured["days"])

    def includes(self, day: Column | str) -> Column:
        """Return whether ``day`` is in scope. On a partition column, this predicate enables partition pruning."""
        return F.unix_date(day).isin(self._days)

    def context(self, facts_df: DataFrame) -> DataFrame:
        """Return the facts needed to evaluate the scope, including its lookback window."""
        return self._select(
            facts_df,
            F.col("transaction_day"),
            "transaction_date",
            F.col("_first") - self._reach,
        )

    def covered(self, hits_df: DataFrame) -> DataFrame:
        """Return the hits whose ``card_num`` and ``event_dt`` fall within the scope."""
        return self._select(
            hits_df, to_business_day("event_dt"), "event_dt", F.col("_first")
        )

    def _select(
        self, df: DataFrame, day: Column, time_column: str, start_time: Column
    ) -> DataFrame:
        in_range = F.col(time_column).between(start_time, F.col("_last") + self._reach)
        return self._stretches.matches(
            df.filter(self.includes(day)).withColumn("_day", day), in_range
        ).drop("_day")


def find_hits_in_scope(scope: Scope, bank: Bank, settings: RuleSettings) -> DataFrame:
    """Return the documented rules' hits within ``scope``, evaluating only the facts in it and its lookback window."""
    scoped_bank = bank.with_facts(
        materialize(scope.context(bank.facts), "nearby-facts")
    )
    return scope.covered(documented.hits(documented.judge(scoped_bank, settings)))


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows inserted, updated or deleted from ``old_df`` to ``new_df``. Deletes are marked ``withdrawn``."""
    row_struct = F.struct(*old_df.columns)
    joined_df = old_df.select(*key_columns, row_struct.alias("was")).join(
        new_df.select(*key_columns, row_struct.alias("now")), list(key_columns), "full"
    )
    changed_df = joined_df.filter("NOT was <=> now").withColumn(
        "row", F.coalesce("now", "was")
    )
    return changed_df.selectExpr("row.*", "now IS NULL AS withdrawn")


def _owners_to_compare(
    previous_bank: Bank, current_bank: Bank
) -> tuple[DataFrame, DataFrame]:
    """Return previous and current owners. If the holders match, only owners with blacklist changes can differ."""
    if not previous_bank.holders.sameSemantics(current_bank.holders):
        return previous_bank.owners, current_bank.owners
    entries_df = union_all(
        bank.blacklist.select("passport", "entry_dt").distinct()
        for bank in (previous_bank, current_bank)
    )
    changed_passports_df = (
        entries_df.groupBy("passport", "entry_dt")
        .count()
        .filter("count = 1")
        .select("passport")
        .distinct()
    )
    holders_df = KeySet(changed_passports_df, ["passport"]).matches(
        current_bank.holders
    )
    return with_blacklist_start_date(
        holders_df, previous_bank.blacklist
    ), with_blacklist_start_date(holders_df, current_bank.blacklist)


def _changed_cards(old_owners_df: DataFrame, new_owners_df: DataFrame) -> DataFrame:
    """Return each card whose rule inputs changed, with the earliest date on which a result can differ."""
    # A null contract end date means never valid, whereas a null passport date never triggers a rule.
    rule_inputs_sql = f"""struct(struct(client_id, passport) AS owner, listed_from, passport_valid_to,
                      coalesce(valid_to, {_EARLIEST_DAY}) AS valid_to)"""
    old_df = old_owners_df.selectExpr("card_num", f"{rule_inputs_sql} AS was")
    new_df = new_owners_df.selectExpr("card_num", f"{rule_inputs_sql} AS now")
    date_columns = ("listed_from", "passport_valid_to", "valid_to")
    changed_dates_sql = ", ".join(
        f"if(was.{name} <=> now.{name}, NULL, least(was.{name}, now.{name}))"
        for name in date_columns
    )
    changed_from_sql = f"if(was.owner <=> now.owner, least({changed_dates_sql}), {_EARLIEST_DAY}) AS changed_from"
    return (
        old_df.join(new_df, "card_num", "full")
        .filter("NOT was <=> now")
        .selectExpr("card_num", changed_from_sql)
    )


def _changed_terminals(
    old_history_df: DataFrame, new_history_df: DataFrame
) -> DataFrame:
    """Return each terminal with a version in only one history, and the start date of the earliest such version."""
    version_counts_df = (
        old_history_df.select(*_TERMINAL_VERSION_COLUMNS)
        .union(new_history_df.select(*_TERMINAL_VERSION_COLUMNS))
        .groupBy(*_TERMINAL_VERSION_COLUMNS)
        .count()
    )
    changed_versions_df = version_counts_df.filter("count = 1").withColumnRenamed(
        "terminal_id", "terminal"
    )
    return changed_versions_df.groupBy("terminal").agg(
        F.min("effective_from").alias("changed_from")
    )
