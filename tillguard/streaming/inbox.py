"""The inbox folder that feeds staged deliveries to streaming queries, and a helper to start those queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillguard.schemas import TableSpec
from tillguard.sources.folders import Folder
from tillguard.sources.tables import Warehouse


@dataclass(frozen=True)
class Inbox:
    """Parquet deliveries under ``<location>/<staging table>/<delivery>/``, published oldest first."""

    spark: SparkSession
    location: str

    def publish(self, spec: TableSpec, df: DataFrame, delivery_name: str) -> None:
        """Atomically publish one or more complete file dates, so no micro-batch sees a partial delivery."""
        folder = self._folder(spec)
        temp_name = f".{uuid.uuid4().hex}"
        df.write.parquet(f"{folder.uri}/{temp_name}")
        folder.reveal(temp_name, delivery_name)

    def stream(self, spec: TableSpec) -> DataFrame:
        """Return a streaming DataFrame of existing and future deliveries, using the table's declared schema."""
        folder = self._folder(spec)
        folder.create()
        return (
            self.spark.readStream.schema(spec.ddl)
            .option("recursiveFileLookup", True)
            .parquet(folder.uri)
        )

    def _folder(self, spec: TableSpec) -> Folder:
        return Folder(self.spark, f"{self.location}/{spec.name}")


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` for each micro-batch. The last batch may be replayed after a restart.

    The checkpoint is stored in the warehouse, alongside the tables it tracks. With a trigger interval in ``every``,
    such as ``"1 minute"``, the query keeps running; otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.location}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
