"""Ingest the delivered files and the bank's source tables into staging."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.errors import DataQualityError
from tillguard.functions.text import backup_path, parent_folder
from tillguard.operators.dimensions import DIMENSIONS
from tillguard.operators.keys import lookup_join, with_ids
from tillguard.schemas import TableSpec
from tillguard.scratch import materialize, materialize_with_metrics, step_with_scratch
from tillguard.session import run_concurrently
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.extracts import Source
from tillguard.sources.feeds import (
    FEEDS,
    STAGING_COLUMN_RENAMES,
    TERMINALS,
    Feed,
    file_outcomes,
    pending_files,
)
from tillguard.sources.tables import WHOLE_TABLE, Warehouse, Write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageResult:
    """Result of a staging run. ``outcomes`` has one row per attempted file, with the failure reason if any."""

    outcomes: DataFrame
    loaded_files: int
    failed_files: int

    @property
    def succeeded(self) -> bool:
        return not self.failed_files


def stage_all(
    warehouse: Warehouse,
    folder: DropFolder,
    source: Source,
    whole_snapshots: bool = False,
) -> StageResult:
    """Stage the pending files of all three feeds, and reload the three source tables."""
    result, _ = run_concurrently(
        warehouse.spark,
        partial(stage_files, warehouse, folder, whole_snapshots=whole_snapshots),
        partial(copy_source_tables, warehouse, source),
    )
    return result


def copy_source_tables(warehouse: Warehouse, source: Source) -> dict[str, int]:
    """Overwrite the staged clients, accounts and cards from the source and return the row count per table."""
    specs = [dimension.staged for dimension in DIMENSIONS]
    counts = warehouse.write(
        *(Write(spec, source.read(spec), WHOLE_TABLE) for spec in specs)
    )
    return {spec.name: row_count for spec, row_count in zip(specs, counts)}


def import_tables(
    warehouse: Warehouse, source: Source, specs: Sequence[TableSpec]
) -> None:
    """Import staged rows or a load ledger from a legacy system. Rerunning replaces the previous import."""
    roll_back_incomplete_attempt(warehouse)
    warehouse.write(*(Write(spec, source.read(spec), "import") for spec in specs))


def roll_back_incomplete_attempt(warehouse: Warehouse) -> None:
    """Roll back the rows and outcomes of a run that never committed to the ledger. Its files remain pending."""
    label = _attempt_label(warehouse)
    for spec in (*(feed.staging for feed in FEEDS), schemas.FILE_OUTCOMES):
        warehouse.table(spec).withdraw(label)


@step_with_scratch()
def stage_files(
    warehouse: Warehouse,
    folder: DropFolder,
    feeds: Sequence[Feed] = FEEDS,
    *,
    listing: DataFrame | None = None,
    whole_snapshots: bool = False,
) -> StageResult:
    """Stage every file of the given feeds that is not marked processed in the ledger. Each file loads atomically.

    The ledger is committed last. If the job stops before that, its staged rows are never loaded downstream, and
    the next run rereads the files' current contents.

    Args:
        listing: a subset of the folder's listing to process. Defaults to the full listing.
        whole_snapshots: if a terminal workbook fails, defer all workbooks of that date so that the failed
            branch's terminals do not appear deleted. They are retried together.
    """
    roll_back_incomplete_attempt(warehouse)
    pending_df = pending_files(
        folder.listing() if listing is None else listing,
        warehouse.read(schemas.LOAD_LEDGER),
    )
    selected_df = pending_df.filter(F.col("feed").isin([feed.name for feed in feeds]))
    files_df, file_metrics = materialize_with_metrics(
        selected_df, "waiting-files", files=F.count("*")
    )
    if not file_metrics["files"]:
        log.info("staging: no file is waiting")
        return StageResult(warehouse.table(schemas.FILE_OUTCOMES).empty(), 0, 0)

    records_df = _decode(feeds, folder, files_df)
    file_status_df = file_outcomes(files_df, records_df)
    if whole_snapshots:
        file_status_df = _hold_back_incomplete_snapshots(file_status_df)
    outcomes_df, outcome_metrics = materialize_with_metrics(
        file_status_df, "file-outcomes", failed=F.count_if(~F.col("loaded"))
    )
    failed_count = outcome_metrics["failed"]
    loaded_count = file_metrics["files"] - outcome_metrics["failed"]
    if warehouse.strict and failed_count:
        warehouse.write(
            Write(
                schemas.FILE_OUTCOMES,
                outcomes_df.filter("NOT loaded"),
                _attempt_label(warehouse),
            )
        )
        raise DataQualityError(
            f"{failed_count} files failed; see {schemas.FILE_OUTCOMES.name}"
        )

    _store_and_archive(warehouse, folder, feeds, records_df, outcomes_df)
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "staging: %d files loaded, %d failed",
        loaded_count,
        failed_count,
    )
    outcomes_table = warehouse.table(schemas.FILE_OUTCOMES)
    return StageResult(
        outcomes_table.read(after=outcomes_table.version - 1),
        loaded_count,
        failed_count,
    )


def staged_workbook_rows(warehouse: Warehouse) -> DataFrame:
    """Return all staged terminal workbook rows, with ``is_latest`` flagging the latest workbook in each folder."""
    return _with_latest_flag(warehouse, warehouse.read(TERMINALS.staging))


def _with_latest_flag(warehouse: Warehouse, workbook_rows_df: DataFrame) -> DataFrame:
    workbooks_df = warehouse.read(schemas.FILE_OUTCOMES).filter(
        F.col("loaded") & (F.col("feed") == TERMINALS.name)
    )
    branch = parent_folder("file_path").alias("branch")
    latest_dates_df = workbooks_df.groupBy(branch).agg(
        F.max("file_date").alias("latest_date")
    )
    joined_df = lookup_join(
        workbook_rows_df.select("*", branch), latest_dates_df, "branch"
    )
    return joined_df.withColumn("is_latest", F.expr("file_date = latest_date")).drop(
        "branch", "latest_date"
    )


def _store_and_archive(
    warehouse: Warehouse,
    folder: DropFolder,
    feeds: Sequence[Feed],
    records_df: DataFrame,
    outcomes_df: DataFrame,
) -> None:
    """Stage and archive the successful files, and only then record all attempts in the ledger."""
    loaded_df = outcomes_df.filter("loaded")
    label = _attempt_label(warehouse)
    last_id = warehouse.table(schemas.LOAD_LEDGER).last_id
    staging_writes = [
        Write(feed.staging, _data_rows(feed, records_df, loaded_df), label)
        for feed in feeds
    ]
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.write,
            *staging_writes,
            Write(schemas.FILE_OUTCOMES, outcomes_df, label),
        ),
        partial(folder.archive, loaded_df, warehouse.location),
    )
    final_writes, metadata = [], {}
    if TERMINALS in feeds:
        # A branch's latest workbook is either from this run or was the latest after the last completed run.
        snapshots_table = warehouse.table(TERMINALS.staging)
        current_table = warehouse.table(schemas.STG_TERMINALS)
        previous_df = current_table.read(
            until=warehouse.progress(current_table.spec, schemas.LOAD_LEDGER)
        )
        flagged_df = _with_latest_flag(
            warehouse,
            previous_df.union(snapshots_table.read(after=snapshots_table.version - 1)),
        )
        final_writes.append(
            Write(current_table.spec, flagged_df.filter("is_latest"), WHOLE_TABLE)
        )
        metadata[current_table.spec.name] = current_table.version + 1
    warehouse.write(
        *final_writes,
        Write(
            schemas.LOAD_LEDGER,
            with_ids(_ledger_entries(outcomes_df), last_id),
            notes=metadata,
        ),
    )


def _attempt_label(warehouse: Warehouse) -> str:
    """Return the label shared by all writes that the next ledger commit will finalize."""
    return f"after-{warehouse.table(schemas.LOAD_LEDGER).version}"


def _decode(
    feeds: Sequence[Feed], folder: DropFolder, files_df: DataFrame
) -> DataFrame:
    """Parse all files once, in a single job. File outcomes and data rows both derive from the materialized records."""
    record_dfs = (
        feed.decode(folder, files_df.filter(F.col("feed") == feed.name)).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in feeds
    )
    return materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), record_dfs),
        "records",
    )


def _hold_back_incomplete_snapshots(outcomes_df: DataFrame) -> DataFrame:
    failed_df = outcomes_df.filter(~F.col("loaded") & (F.col("feed") == TERMINALS.name))
    incomplete_df = failed_df.select(
        "feed", "file_date", F.lit(True).alias("incomplete")
    ).distinct()
    is_deferred = F.expr("loaded AND incomplete IS NOT NULL")
    column_updates = {
        "loaded": F.col("loaded") & ~is_deferred,
        "row_count": F.when(is_deferred, 0).otherwise(F.col("row_count")),
        "reason": F.when(
            is_deferred, "held back: another workbook of this snapshot failed"
        ).otherwise(F.col("reason")),
    }
    # Safe to broadcast: there is at most one incomplete snapshot per day.
    flagged_df = outcomes_df.join(
        F.broadcast(incomplete_df), ["feed", "file_date"], "left"
    )
    return flagged_df.withColumns(column_updates).select(*outcomes_df.columns)


def _data_rows(feed: Feed, records_df: DataFrame, loaded_df: DataFrame) -> DataFrame:
    files_df = loaded_df.filter(F.col("feed") == feed.name).select(
        "file_path", "file_date"
    )
    feed_records_df = records_df.filter(
        (F.col("feed") == feed.name) & ~F.col("is_header")
    )
    return lookup_join(feed_records_df, files_df, "file_path").withColumnsRenamed(
        STAGING_COLUMN_RENAMES
    )


def _ledger_entries(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.select(
        F.col("file_path").alias("file_name"),
        "file_date",
        F.col("loaded").alias("processed_flg"),
        F.when(F.col("loaded"), backup_path("file_path")).alias("backup_path"),
    )
