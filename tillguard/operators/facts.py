"""Deduplicate staged rows into facts. The earliest delivery takes precedence, so stored facts are immutable."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.key_sets import KeySet, should_prefilter, find_duplicate_keys
from tillguard.operators.keys import first_per_key, lookup_join, null_safe_anti_join
from tillguard.schemas import OPEN_END, TRANSACTION_COLUMNS
from tillguard.scratch import materialize

TRANSACTION_DETAILS = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]


def to_facts(staged: DataFrame) -> DataFrame:
    """Project staged rows with a non-null id onto the fact table's schema."""
    return staged.filter("transaction_id IS NOT NULL").selectExpr(
        *TRANSACTION_COLUMNS, "file_date AS create_dt"
    )


def unique_facts(staged: DataFrame) -> DataFrame:
    """Deduplicate by transaction id, keeping the first row ordered by delivery date, then by the other columns."""
    return first_per_key(
        to_facts(staged), ["transaction_id"], ["create_dt", *TRANSACTION_DETAILS]
    )


def first_delivery_facts(staged: DataFrame) -> DataFrame:
    """Return all rows from each transaction id's earliest delivery, including duplicates within that delivery."""
    facts = to_facts(staged)
    redelivered = (
        facts.groupBy("transaction_id")
        .agg(F.min("create_dt").alias("first_dt"), F.max("create_dt").alias("last_dt"))
        .filter("first_dt < last_dt")
    )
    return lookup_join(
        facts,
        redelivered,
        "transaction_id",
        "left_anti",
        F.expr("create_dt > first_dt"),
    )


class DuplicateSplit:
    """Split a materialized table of staged transactions so that only potential duplicates are sorted and shuffled.

    Attributes:
        contested: all rows for the potentially duplicated ids, which cover every duplicate and may include false
            positives. For a small table, this is the entire table.
    """

    def __init__(self, staged: DataFrame, total: int | None = None):
        self._staged = self.contested = staged
        self._hashes = None
        total = staged.count() if total is None else total
        if should_prefilter(total):
            keyed_rows = staged.filter("transaction_id IS NOT NULL")
            hashes = keyed_rows.select(F.xxhash64("transaction_id").alias("_id_hash"))
            self._hashes = KeySet(
                find_duplicate_keys(hashes, ["_id_hash"], total), ["_id_hash"]
            )
            self.contested = materialize(
                self._select(keyed_rows, "_is_contested"), "contested-rows"
            )

    def facts(
        self, deduplicate: Callable[[DataFrame], DataFrame] = unique_facts
    ) -> DataFrame:
        """Return the facts for the whole table, applying the per-id ``deduplicate`` only to potential duplicates."""
        deduplicated = deduplicate(self.contested)
        return (
            deduplicated
            if self._hashes is None
            else to_facts(self.uncontested(self._staged)).unionByName(deduplicated)
        )

    def uncontested(self, df: DataFrame) -> DataFrame:
        """Filter this table's rows or facts to those whose id is not a potential duplicate."""
        return (
            df.limit(0)
            if self._hashes is None
            else self._select(df, "NOT _is_contested")
        )

    def _select(self, df: DataFrame, condition: str) -> DataFrame:
        flagged = self._hashes.mark(
            df.withColumn("_id_hash", F.xxhash64("transaction_id")), "_is_contested"
        )
        return flagged.filter(condition).select(*df.columns)


def find_conflicting_duplicates(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the staged rows that have a non-null id and no exact match in ``facts``."""
    return null_safe_anti_join(
        staged.filter("transaction_id IS NOT NULL"), facts, list(TRANSACTION_COLUMNS)
    )


def build_blacklist_entries(staged: DataFrame) -> DataFrame:
    """Return one entry per passport and entry date, effective from its earliest delivery."""
    return (
        staged.filter("passport IS NOT NULL")
        .groupBy("passport", "entry_dt")
        .agg(
            F.min("file_date").alias("effective_from"),
            F.lit(OPEN_END).alias("effective_to"),
        )
    )
