"""Readers for tables outside the warehouse: Parquet extracts, a catalog or the bank's database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.schemas import TableSpec

FEED_FILES = TableSpec(
    "feed_files", {"file_path": "string", "file_bytes": "binary"}, key=("file_path",)
)
FEED_ARRIVALS = TableSpec(
    "feed_arrivals",
    {
        "file_path": "string",
        "started_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
    key=("file_path",),
)
FRAUD_REVIEWS = TableSpec(
    "fraud_reviews",
    {"transaction_id": "string", "review_dt": "date", "is_fraud": "boolean"},
)

# Base file name of each table in an extract folder.
EXTRACT_NAMES = {
    schemas.STG_TRANSACTIONS: "card_transactions",
    schemas.STG_TERMINAL_SNAPSHOTS: "terminal_snapshots",
    schemas.STG_BLACKLIST: "passport_blacklist",
    schemas.STG_CLIENTS: "bank_clients",
    schemas.STG_ACCOUNTS: "bank_accounts",
    schemas.STG_CARDS: "bank_cards",
    schemas.LOAD_LEDGER: "load_ledger",
    FEED_FILES: "feed_files",
    FEED_ARRIVALS: "feed_arrivals",
    FRAUD_REVIEWS: "fraud_reviews",
}
# Source table names in the bank's database.
DATABASE_NAMES = {
    schemas.STG_CLIENTS: "clients",
    schemas.STG_ACCOUNTS: "accounts",
    schemas.STG_CARDS: "cards",
}


class Source(Protocol):
    """Interface for reading a table by its spec. ``Warehouse`` also implements it."""

    def read(self, spec: TableSpec) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetSource:
    """Reads each table from a ``<name><suffix>.parquet`` file or directory in a folder, using its declared schema."""

    spark: SparkSession
    folder: str
    suffix: str = ""

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{EXTRACT_NAMES[spec]}{self.suffix}.parquet"
        )


@dataclass(frozen=True)
class CatalogSource:
    """Reads the bank's source tables from a namespace in the session catalog."""

    spark: SparkSession
    namespace: str

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{DATABASE_NAMES[spec]}").select(
            *spec.names
        )


@dataclass(frozen=True)
class JdbcSource:
    """Reads the bank's source tables from a relational database over JDBC.

    Attributes:
        properties: connection properties such as ``user``, ``password`` and ``fetchsize``.
        split_points: partition boundary keys by table name, in the database's ascending order. The resulting
            key ranges are read in parallel.
        connections: number of roughly equal partitions for a table not listed in ``split_points``.
            The database computes the boundaries, which requires one sort of the keys.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_points: Mapping[str, Sequence[str]] = field(default_factory=dict)
    connections: int = 8

    def read(self, spec: TableSpec) -> DataFrame:
        table, key = DATABASE_NAMES[spec], spec.key[0]
        bounds = (
            self.split_points[table]
            if table in self.split_points
            else self._even_split_points(table, key)
        )
        return self._select(table, key_range_predicates(key, bounds)).select(
            *spec.names
        )

    def _even_split_points(self, table: str, key: str) -> list[str]:
        """Compute balanced partition boundaries, collecting one row per connection.

        Boundaries are sorted by tile number because the database's collation may differ from Spark's.
        """
        if self.connections < 2:
            return []
        ntile_expr = f"NTILE({self.connections}) OVER (ORDER BY {key})"
        tile_sql = (
            f"SELECT {key}, {ntile_expr} AS tile FROM {table} WHERE {key} IS NOT NULL"
        )
        bounds_df = self._select(
            f"(SELECT tile, MIN({key}) AS first_key FROM ({tile_sql}) tiles GROUP BY tile) starts"
        )
        return list(
            dict.fromkeys(first_key for _, first_key in sorted(bounds_df.collect()))
        )[1:]

    def _select(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


def key_range_predicates(key: str, split_points: Sequence[str]) -> list[str]:
    """Build SQL range predicates on a string key that cover every row exactly once, including null keys."""
    bounds = ["'" + point.replace("'", "''") + "'" for point in split_points]
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} >= {lower} AND {key} < {upper}" for lower, upper in pairwise(bounds)
    ]
    return [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} >= {bounds[-1]}",
    ]
