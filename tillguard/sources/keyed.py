"""Result tables that support upserts and deletes at a write cost proportional to the size of the change."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.operators.keys import first_per_key
from tillguard.schemas import TableSpec
from tillguard.sources.tables import WHOLE_TABLE, Warehouse, Write

COMPACT_EVERY = 50


class ChangeLogTable:
    """A merge-on-read table backed by a change log. Reads resolve each key to its latest entry."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spec = spec
        self.log = warehouse.table(
            TableSpec(
                spec.name,
                {**spec.columns, "withdrawn": "boolean", "revision": "bigint"},
            )
        )

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows.

        ``prefilter`` is applied to the log before deduplication and must keep either all or none of a key's entries.
        """
        log_df = prefilter(self.log.read()) if prefilter else self.log.read()
        if self.log.version > 1:
            log_df = first_per_key(
                log_df.withColumn("_age", -F.col("revision")), self.spec.key, ["_age"]
            )
        return log_df.filter("NOT withdrawn").select(*self.spec.names)

    def merge(
        self, changes_df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Upsert rows by key, and delete those whose optional ``withdrawn`` column is true.

        Returns the changes as stored in the log.
        """
        revision = self.log.version + 1
        self.warehouse.write(
            Write(self.log.spec, self._entries(changes_df, revision), notes=notes or {})
        )
        if revision % COMPACT_EVERY == 0:
            self.warehouse.write(
                Write(self.log.spec, self._entries(self.read(), revision), WHOLE_TABLE)
            )
        return self.log.read(after=revision - 1, until=revision).drop("revision")

    @staticmethod
    def _entries(rows: DataFrame, revision: int) -> DataFrame:
        is_deleted = F.col("withdrawn") if "withdrawn" in rows.columns else F.lit(False)
        return rows.withColumns({"withdrawn": is_deleted, "revision": F.lit(revision)})
