"""Container for the input data of the fraud rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.functions.times import to_business_day
from tillguard.operators.dimensions import build_card_owners
from tillguard.operators.history import history_before, with_city_code
from tillguard.operators.key_sets import KeySet, should_prefilter
from tillguard.operators.timelines import (
    UNSLICED_CARD_TIMELINES,
    Timelines,
    plan_card_timelines,
)
from tillguard.rules import definitions as rule
from tillguard.scratch import materialize
from tillguard.sources.tables import WarehouseSnapshot, Warehouse

# All fact columns that the rules read.
RULE_INPUTS = (
    "transaction_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_result",
    "terminal",
)


@dataclass(frozen=True)
class Bank:
    """Warehouse DataFrames used by the rules, either read from storage or computed lazily.

    Attributes:
        holders: cards joined to their account and client; see :func:`build_card_owners`.
        timelines: the plan for slicing the timelines of high-volume cards.
        is_screened: whether the facts have been prefiltered by :meth:`screened`.
    """

    facts: DataFrame
    terminal_history: DataFrame
    blacklist: DataFrame
    accounts: DataFrame
    holders: DataFrame
    timelines: Timelines
    is_screened: bool = False

    @classmethod
    def stored(cls, warehouse: Warehouse | WarehouseSnapshot, cut: bool = True) -> Bank:
        """Read the rule inputs from a warehouse or warehouse snapshot.

        Planning the timeline slices scans the facts. Pass ``cut=False`` if the rules will only run on the result of
        :meth:`with_facts`, or when reading a snapshot.
        """
        facts = warehouse.read(schemas.FACT_TRANSACTIONS)
        accounts = warehouse.read(schemas.DIM_ACCOUNTS)
        timelines = UNSLICED_CARD_TIMELINES
        if cut:
            timelines = plan_card_timelines(
                facts, warehouse.table(schemas.FACT_TRANSACTIONS).written_rows
            )
        return cls(
            facts=facts,
            terminal_history=warehouse.read(schemas.DIM_TERMINALS),
            blacklist=warehouse.read(schemas.FACT_BLACKLIST),
            accounts=accounts,
            holders=build_card_owners(
                warehouse.read(schemas.DIM_CARDS),
                accounts,
                warehouse.read(schemas.DIM_CLIENTS),
            ),
            timelines=timelines,
        )

    def with_facts(self, facts: DataFrame) -> Bank:
        """Return a copy that uses another stored fact table, with its timelines replanned."""
        return replace(
            self, facts=facts, timelines=plan_card_timelines(facts), is_screened=False
        )

    def screened(self, lookback: timedelta) -> Bank:
        """Prefilter the facts without changing the hits of rules with this ``lookback``. Small inputs are unchanged.

        A fact is kept if it is close in time to another on the same card that may differ in city or result
        (``is_close``), or if its owner's passport or any of their contracts may be invalid that day (``is_doubtful``).
        No other fact can be flagged or affect a rule's result.
        """
        if self.is_screened or not should_prefilter(self.timelines.total):
            return self
        holders = materialize(self.holders, "holders")
        history = materialize(self.terminal_history, "terminals")
        bank = replace(self, holders=holders, terminal_history=history)
        last_day = F.date_from_unix_date(
            F.lit(self.facts.agg(F.max(F.unix_date(to_business_day()))).first()[0] or 0)
        )
        invalid_passport = rule.blacklisted(last_day) | rule.passport_expired(last_day)
        invalid_contract = rule.contract_invalid(last_day) | rule.contract_invalid(
            last_day, "weakest_valid_to"
        )
        candidate_owners = rule.with_earliest_contract_end(
            bank.owners, self.accounts
        ).filter(invalid_passport | invalid_contract)
        event_attributes = with_city_code(self.facts, history).select(
            "card_num", "transaction_date", "city_code", "oper_result"
        )
        facts = self.timelines.mark_close(
            self.facts.select(*RULE_INPUTS), lookback, event_attributes
        )
        facts = KeySet(candidate_owners.select("card_num"), ["card_num"]).mark(
            facts, "is_doubtful"
        )
        facts = facts.withColumn(
            "is_doubtful", F.expr("is_doubtful OR transaction_date IS NULL")
        )
        return replace(
            bank, facts=facts.filter("is_close OR is_doubtful"), is_screened=True
        )

    def with_sequence_verdicts(
        self, apply_rules: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the facts with the columns added by ``apply_rules``, including ``changes_city`` and ``ends_probing``.

        If the facts are prefiltered, only those that may still be flagged are returned, and those with no nearby
        transaction get nulls in the added columns.
        """
        if not self.is_screened:
            return apply_rules(self.facts)
        close_candidates = apply_rules(self.facts.filter("is_close")).filter(
            "is_doubtful OR changes_city OR ends_probing"
        )
        return close_candidates.unionByName(
            self.facts.filter("NOT is_close"), allowMissingColumns=True
        )

    @cached_property
    def owners(self) -> DataFrame:
        """The cardholders with the blacklist start date of each passport."""
        return rule.with_blacklist_start_date(self.holders, self.blacklist)

    def last_delivery(self) -> date | None:
        """Return the date of the latest delivery that changed any data."""
        change_dates = self.terminal_history.select("effective_from").union(
            self.blacklist.select("effective_from")
        )
        return (
            change_dates.union(self.facts.select("create_dt"))
            .agg(F.max("effective_from"))
            .first()[0]
        )

    def as_of(self, cutoff_date: date) -> Bank:
        """Return the data delivered on or before ``cutoff_date``. Clients, accounts and cards are not versioned."""
        return replace(
            self,
            facts=self.facts.filter(F.col("create_dt") <= F.lit(cutoff_date)),
            terminal_history=history_before(
                self.terminal_history, cutoff_date + timedelta(days=1)
            ),
            blacklist=self.blacklist.filter(
                F.col("effective_from") <= F.lit(cutoff_date)
            ),
        )
