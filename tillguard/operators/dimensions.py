"""Build current-state dimensions from source tables without key constraints, and resolve cards to their owners."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.functions.text import full_name
from tillguard.operators.keys import lookup_join
from tillguard.schemas import TableSpec


@dataclass(frozen=True)
class Dimension:
    """Mapping from a staged source table to a dimension with one row per key.

    Identical rows are deduplicated. If a key has conflicting rows, all of them are rejected, since there is no
    way to tell which is correct.
    """

    staged: TableSpec
    stored: TableSpec
    renames: Mapping[str, str] = field(default_factory=dict)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid, deduplicated rows in the dimension's schema."""
        deduplicated = (
            self._extremes(df)
            .filter("least = greatest")
            .select(*self.staged.key, "least.*")
        )
        return deduplicated.withColumnsRenamed(dict(self.renames)).select(
            *self.stored.names
        )

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rejected source rows, each with its ``reason``."""
        (key,) = self.staged.key
        conflicting_rows = lookup_join(
            df,
            self._extremes(df).filter("least != greatest").select(key),
            key,
            "left_semi",
        )
        null_key_rows = df.filter(F.col(key).isNull()).withColumn(
            "reason", F.lit("null_key")
        )
        return null_key_rows.unionByName(
            conflicting_rows.withColumn("reason", F.lit("repeated_key"))
        )

    def _extremes(self, df: DataFrame) -> DataFrame:
        """Return the minimum and maximum row per key. They are equal if and only if all its rows are identical."""
        (key,) = self.staged.key
        attributes = F.struct(*(name for name in self.staged.names if name != key))
        keyed_rows = df.filter(F.col(key).isNotNull())
        return keyed_rows.groupBy(key).agg(
            F.min(attributes).alias("least"), F.max(attributes).alias("greatest")
        )


CLIENTS = Dimension(schemas.STG_CLIENTS, schemas.DIM_CLIENTS)
ACCOUNTS = Dimension(
    schemas.STG_ACCOUNTS, schemas.DIM_ACCOUNTS, {"account": "account_num"}
)
CARDS = Dimension(schemas.STG_CARDS, schemas.DIM_CARDS, {"account": "account_num"})
DIMENSIONS = (CLIENTS, ACCOUNTS, CARDS)


def build_card_owners(
    cards: DataFrame, accounts: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return one row per card that has a matching account and client.

    The three dimensions are pre-joined so that transactions need one join instead of three.
    """
    client_details = clients.select(
        "client_id",
        full_name().alias("fio"),
        F.col("passport_num").alias("passport"),
        "phone",
        "passport_valid_to",
    )
    card_accounts = lookup_join(
        cards, accounts.withColumnRenamed("client", "client_id"), "account_num"
    )
    return lookup_join(card_accounts, client_details, "client_id")


def with_owner(facts: DataFrame, owners: DataFrame, how: str = "inner") -> DataFrame:
    """Join each transaction to its card's account and client."""
    return lookup_join(facts, owners, "card_num", how)
