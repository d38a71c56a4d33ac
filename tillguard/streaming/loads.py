"""Streaming queries that stage incoming files and load inbox deliveries into the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillguard import schemas
from tillguard.operators.keys import null_safe_anti_join
from tillguard.plans.loading import (
    STAGING_TABLE_BY_TARGET,
    load_blacklist,
    load_transactions,
    merge_terminal_snapshots,
)
from tillguard.plans.staging import roll_back_incomplete_attempt, stage_files
from tillguard.schemas import TableSpec
from tillguard.session import run_concurrently
from tillguard.sources.drop_folder import DropFolder, is_skipped_by_scan
from tillguard.sources.feeds import TRANSACTIONS, Feed
from tillguard.sources.tables import Batch, Warehouse
from tillguard.streaming.inbox import Inbox, start

Monitor = Callable[[Warehouse], None]

LOADERS = {
    schemas.FACT_TRANSACTIONS: load_transactions,
    schemas.FACT_BLACKLIST: load_blacklist,
    schemas.DIM_TERMINALS: merge_terminal_snapshots,
}


def watch_drop_folder(
    warehouse: Warehouse,
    folder: DropFolder,
    feed: Feed = TRANSACTIONS,
    every: str | None = None,
    max_files_per_trigger: int = 50_000,
) -> StreamingQuery:
    """Stage, archive and record each feed file once, as it arrives.

    A failed file is recorded and retried when its size or modification time changes. Spark's file source emits each
    path only once, so failed files are checked at startup and on every micro-batch. The stream carries only file
    paths; the contents are read the same way as in the batch job.
    """

    def stage_batch(new_files: DataFrame, include: Column) -> None:
        roll_back_incomplete_attempt(warehouse)
        failed_files = warehouse.read(schemas.FILE_OUTCOMES).filter("NOT loaded")
        paths = (
            failed_files.select("file_path")
            .union(new_files)
            .distinct()
            .withColumn("is_named", F.lit(True))
        )
        eligible = (
            folder.listing()
            .join(paths, "file_path", "left")
            .filter(F.col("is_named") | include)
            .drop("is_named")
        )
        files_to_stage = null_safe_anti_join(
            eligible, failed_files, ["file_path", *schemas.FILE_STATE_COLUMNS]
        )
        stage_files(warehouse, folder, [feed], listing=files_to_stage)

    outcomes_table = warehouse.table(schemas.FILE_OUTCOMES)
    if outcomes_table.version:
        stage_batch(outcomes_table.empty().select("file_path"), include=F.lit(False))
    files_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(
            folder.scan_root,
            recursiveFileLookup=True,
            pathGlobFilter=f"{feed.name}_*.{feed.extension}",
        )
    )
    paths_df = folder.with_file_path(files_df).select("file_path")
    return start(
        paths_df,
        warehouse,
        feed.name,
        lambda df, _: stage_batch(df, include=is_skipped_by_scan()),
        every,
    )


def follow_deliveries(
    warehouse: Warehouse,
    inbox: Inbox,
    tables: Sequence[TableSpec] = (schemas.FACT_TRANSACTIONS,),
    monitors: Sequence[Monitor] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Stream inbox deliveries into the warehouse ``tables`` and run the ``monitors`` after each micro-batch.

    All feeds share one query, so a monitor never sees one table change while it reads another.
    """
    checkpoint_name = "-".join(table.name for table in tables)
    batch_id_key = f"stream-{checkpoint_name}"

    def load_table(table: TableSpec, batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.table(table).notes.get(batch_id_key, -1) < batch_id:
            table_df = batch_df.filter(F.col("target") == table.name).select(
                *STAGING_TABLE_BY_TARGET[table].names
            )
            LOADERS[table](
                warehouse,
                Batch(table_df, f"batch-{batch_id}", {batch_id_key: batch_id}),
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            *(partial(load_table, table, batch_df, batch_id) for table in tables),
        )
        run_concurrently(
            warehouse.spark, *(partial(monitor, warehouse) for monitor in monitors)
        )

    streams = (
        inbox.stream(STAGING_TABLE_BY_TARGET[table]).withColumn(
            "target", F.lit(table.name)
        )
        for table in tables
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    return start(combined_df, warehouse, checkpoint_name, process_batch, every)
