"""Shared query inputs: the tables in an extract directory and the DataFrames derived from them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.functions.times import to_business_day
from tillguard.operators.dimensions import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    Dimension,
    build_card_owners,
)
from tillguard.operators.facts import (
    DuplicateSplit,
    build_blacklist_entries,
    first_delivery_facts,
    unique_facts,
)
from tillguard.operators.history import first_seen_versions, full_history
from tillguard.operators.timelines import Timelines, plan_card_timelines
from tillguard.plans.presets import CODED, DOCUMENTED, Preset
from tillguard.rules.bank import RULE_INPUTS, Bank
from tillguard.rules.definitions import with_blacklist_start_date
from tillguard.scratch import materialize, create_scratch_path
from tillguard.session import run_concurrently
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.extracts import FEED_FILES, FRAUD_REVIEWS, ParquetSource
from tillguard.sources.tables import Warehouse

# Default run date, matching the last staged delivery.
LAST_DELIVERY = date(2024, 3, 29)


class Extracts(ParquetSource):
    """Lazy reader for a directory of Parquet extracts."""

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read(schemas.STG_TRANSACTIONS)

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.read(schemas.STG_TERMINAL_SNAPSHOTS)

    @cached_property
    def blacklist(self) -> DataFrame:
        return self.read(schemas.STG_BLACKLIST)

    @cached_property
    def reviews(self) -> DataFrame:
        return self.read(FRAUD_REVIEWS)

    @cached_property
    def transaction_count(self) -> int:
        return self.transactions.count()

    @cached_property
    def repeats(self) -> DuplicateSplit:
        return DuplicateSplit(self.transactions, self.transaction_count)

    @cached_property
    def facts(self) -> DataFrame:
        return self.repeats.facts(unique_facts)

    @cached_property
    def terminal_history(self) -> DataFrame:
        return full_history(self.snapshots)

    @cached_property
    def owners(self) -> DataFrame:
        return build_card_owners(
            self.dimension(CARDS), self.dimension(ACCOUNTS), self.dimension(CLIENTS)
        )

    @cached_property
    def listed_owners(self) -> DataFrame:
        return with_blacklist_start_date(self.owners, self.blacklist)

    @cached_property
    def timelines(self) -> Timelines:
        return plan_card_timelines(self.transactions, self.transaction_count)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return dimension.accepted(self.read(dimension.staged))

    def bank(self, preset: Preset = DOCUMENTED) -> Bank:
        """Build the tables that loading the extracts with ``preset`` would produce, without writing them."""
        facts = (
            self.facts
            if preset.unique_facts
            else self.repeats.facts(first_delivery_facts)
        )
        history = (
            self.terminal_history
            if preset.versioned_terminals
            else first_seen_versions(self.snapshots)
        )
        return Bank(
            facts=facts.withColumn("transaction_day", to_business_day()),
            terminal_history=history,
            blacklist=build_blacklist_entries(self.blacklist),
            accounts=self.dimension(ACCOUNTS),
            holders=self.owners,
            timelines=self.timelines,
        )

    def screened_banks(self, lookback: timedelta) -> tuple[Bank, Bank]:
        """Compute :meth:`Bank.screened` for the coded and documented presets in a single pass.

        The coded facts are a superset of the documented ones, and the full history has every city in the coded history.
        """
        coded = self.bank(CODED)
        screened = replace(coded, terminal_history=self.terminal_history).screened(
            lookback
        )
        if not screened.is_screened:
            return coded, self.bank()
        deduplicated = unique_facts(self.repeats.contested)
        candidates = deduplicated.selectExpr(
            *RULE_INPUTS, "true AS is_doubtful", "true AS is_close"
        )
        facts = self.repeats.uncontested(screened.facts).unionByName(candidates)
        return replace(screened, terminal_history=coded.terminal_history), replace(
            screened, facts=facts
        )

    def reusable_bank(self) -> Bank:
        """Like :meth:`bank`, but materialize expensive inputs for reuse. Facts without duplicates are not copied."""
        bank = self.bank()
        fields = ("terminal_history", "holders")
        deduplicate = partial(
            self.repeats.facts,
            lambda duplicates: materialize(unique_facts(duplicates), "facts"),
        )
        materialize_tasks = (
            partial(materialize, getattr(bank, name), name) for name in fields
        )
        facts, *tables = run_concurrently(self.spark, deduplicate, *materialize_tasks)
        return replace(
            bank,
            facts=facts.withColumn("transaction_day", to_business_day()),
            **dict(zip(fields, tables)),
        )

    def later_source(self) -> ParquetSource:
        """Return a source for the client, account and card snapshots as of the next run."""
        return ParquetSource(self.spark, self.folder, "_later")

    def drop_folder(self) -> DropFolder:
        """Create a drop folder containing the pending feed files from the extracts."""
        folder = DropFolder(self.spark, create_scratch_path(self.spark, "drop"))
        folder.unpack(self.read(FEED_FILES))
        return folder


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, create_scratch_path(spark, "warehouse"))
