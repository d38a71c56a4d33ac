"""Load staged rows into the warehouse's dimension and fact tables.

Every load writes its rejected rows to ``<staging table>_quarantine`` and records over-long values, which
are stored unchanged, in ``<staging table>_overlong``. Both are committed before the target table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.errors import PresetMismatchError, StaleSnapshotError
from tillguard.functions.times import to_business_day
from tillguard.operators import history
from tillguard.operators.constraints import (
    has_overlong_value,
    find_overlong_values,
    find_violations,
)
from tillguard.operators.dimensions import DIMENSIONS, Dimension
from tillguard.operators.facts import (
    to_facts,
    build_blacklist_entries,
    find_conflicting_duplicates,
    first_delivery_facts,
    unique_facts,
)
from tillguard.operators.key_sets import (
    KeySet,
    should_prefilter,
    find_duplicate_keys,
    task_count,
)
from tillguard.operators.keys import lookup_join, union_all, null_safe_anti_join
from tillguard.plans.presets import Preset
from tillguard.plans.staging import roll_back_incomplete_attempt
from tillguard.schemas import TableSpec
from tillguard.scratch import materialize, step_with_scratch
from tillguard.session import run_concurrently, with_setting
from tillguard.sources.extracts import EXTRACT_NAMES, Source
from tillguard.sources.tables import WHOLE_TABLE, Batch, Table, Warehouse, Write

log = logging.getLogger(__name__)

# Loads a batch into one warehouse table, and returns the number of rows written.
Loader = Callable[[Warehouse, Batch], int]

# The staging table that feeds each warehouse table.
STAGING_TABLE_BY_TARGET = {
    **{dimension.stored: dimension.staged for dimension in DIMENSIONS},
    schemas.DIM_TERMINALS: schemas.STG_TERMINAL_SNAPSHOTS,
    schemas.FACT_TRANSACTIONS: schemas.STG_TRANSACTIONS,
    schemas.FACT_BLACKLIST: schemas.STG_BLACKLIST,
}

# A large batch is scanned in tasks of about SCAN_ROWS rows. On-time rows are written without a shuffle if they make
# up at least ON_TIME_SHARE of the batch and the output files average at least FILE_ROWS rows.
SCAN_ROWS = 1_000_000
ON_TIME_SHARE = 0.8
FILE_ROWS = 10_000

_SNAPSHOT_DAYS = "snapshot_days"
_UNIQUE_FACTS = "unique_facts"


def load_warehouse(
    warehouse: Warehouse, preset: Preset, external_source: Source | None = None
) -> dict[str, int]:
    """Refresh the dimensions, append new facts and return the number of rows written to each table.

    Reads only the staging rows added since the last load. If ``external_source`` is given, its tables are
    loaded instead. All six tables are processed concurrently, but the facts are committed last: if a
    dimension fails, no facts are loaded.
    """
    check_load_mode(warehouse, preset.unique_facts)
    if external_source is None:
        roll_back_incomplete_attempt(warehouse)
    dimension_loaders: dict[TableSpec, Loader] = {
        **{
            dimension.stored: partial(refresh_dimension, dimension=dimension)
            for dimension in DIMENSIONS
        },
        schemas.DIM_TERMINALS: (
            amend_terminal_history if preset.versioned_terminals else add_new_terminals
        ),
    }
    fact_loaders: dict[TableSpec, Loader] = {
        schemas.FACT_TRANSACTIONS: partial(
            load_transactions, unique=preset.unique_facts
        ),
        schemas.FACT_BLACKLIST: load_blacklist,
    }
    dimensions_future: Future[dict[str, int]] = Future()

    def load_table(
        destination: Warehouse, target: TableSpec, loader: Loader
    ) -> tuple[str, int]:
        source = STAGING_TABLE_BY_TARGET[target]
        batch = (
            build_external_batch(external_source.read(source))
            if external_source
            else destination.backlog(source, target)
        )
        return target.name, loader(destination, batch) if batch else 0

    def load_tables(
        destination: Warehouse, loaders: dict[TableSpec, Loader]
    ) -> dict[str, int]:
        return dict(
            run_concurrently(
                destination.spark,
                *(partial(load_table, destination, *item) for item in loaders.items()),
            )
        )

    def refresh_dimensions() -> None:
        try:
            dimensions_future.set_result(load_tables(warehouse, dimension_loaders))
        except BaseException as error:
            dimensions_future.set_exception(error)
            raise

    fact_warehouse = replace(warehouse, before_commit=dimensions_future.result)
    _, fact_counts = run_concurrently(
        warehouse.spark,
        refresh_dimensions,
        partial(load_tables, fact_warehouse, fact_loaders),
    )
    return dimensions_future.result() | fact_counts


def build_external_batch(rows: DataFrame) -> Batch:
    """Build a batch from external rows, labelled by content fingerprint so that only identical data replaces it."""
    if "file_date" not in rows.columns:
        return Batch(rows, WHOLE_TABLE)
    fingerprint_aggs = (
        F.min("file_date"),
        F.max("file_date"),
        F.count("*"),
        F.bit_xor(F.xxhash64(*rows.columns)),
    )
    return Batch(rows, "/".join(map(str, rows.agg(*fingerprint_aggs).first())))


def refresh_dimension(warehouse: Warehouse, batch: Batch, dimension: Dimension) -> int:
    """Overwrite a dimension from its full source table and return its row count. A failed write keeps the old rows."""
    valid_df = dimension.accepted(batch.rows)
    rejected_df = dimension.rejected(batch.rows)
    return _store(
        warehouse,
        dimension.stored,
        valid_df,
        rejected_df,
        replace(batch, label=WHOLE_TABLE),
        WHOLE_TABLE,
    )


def add_new_terminals(warehouse: Warehouse, batch: Batch) -> int:
    """Insert an initial version of each new terminal and return the number inserted. Existing rows are unchanged."""
    target = warehouse.table(schemas.DIM_TERMINALS)
    new_terminals_df = (
        history.find_unknown_terminals(batch.rows, target.read())
        if target.version
        else batch.rows
    )
    rejected_df = history.rejected_snapshot_rows(batch.rows)
    return _store(
        warehouse,
        target.spec,
        history.first_seen_versions(new_terminals_df),
        rejected_df,
        batch,
    )


def rebuild_terminal_history(warehouse: Warehouse, batch: Batch) -> int:
    """Rebuild the terminal history and return its row count. The batch must contain all snapshots."""
    days = delivery_days(batch.rows)
    return _store_history(
        warehouse,
        history.full_history(batch.rows, days),
        replace(batch, label=WHOLE_TABLE),
        days,
    )


def merge_terminal_snapshots(warehouse: Warehouse, batch: Batch) -> int:
    """Merge a batch of full snapshots into the terminal history and return its row count; 0 for an empty batch.

    A redelivery of the history's latest snapshot replaces the original delivery.

    Raises:
        StaleSnapshotError: a snapshot predates the latest merged one. Backfill it with :func:`amend_terminal_history`.
    """
    merged_days = _merged_days(warehouse)
    days = delivery_days(batch.rows)
    if not days:
        return 0
    if merged_days and days[0] < merged_days[-1]:
        raise StaleSnapshotError(
            f"the snapshot of {days[0]} is older than the history, which runs to {merged_days[-1]}"
        )
    history_df = history.extend_history(
        warehouse.read(schemas.DIM_TERMINALS), batch.rows, days
    )
    return _store_history(warehouse, history_df, batch, merged_days + days)


def amend_terminal_history(warehouse: Warehouse, batch: Batch) -> int:
    """Merge new snapshots or late-arriving rows into the history and return its row count; 0 for an empty batch.

    A branch's late workbook reverts the deletions inferred from its absence. The operation is idempotent.
    """
    merged_days = _merged_days(warehouse)
    days = delivery_days(batch.rows)
    if not days:
        return 0
    history_df = history.amend_history(
        warehouse.read(schemas.DIM_TERMINALS), merged_days, batch.rows, days
    )
    return _store_history(warehouse, history_df, batch, merged_days + days)


def load_staged_snapshots(warehouse: Warehouse) -> int:
    """Load only the pending terminal snapshots and return the history's row count; 0 if none are pending."""
    roll_back_incomplete_attempt(warehouse)
    batch = warehouse.backlog(schemas.STG_TERMINAL_SNAPSHOTS, schemas.DIM_TERMINALS)
    return amend_terminal_history(warehouse, batch) if batch else 0


def withdraw_snapshot(warehouse: Warehouse, day: date) -> None:
    """Remove one day's snapshot from the terminal history, if present."""
    if day in (merged_days := _merged_days(warehouse)):
        history_df = history.history_without_snapshot(
            warehouse.read(schemas.DIM_TERMINALS), merged_days, day
        )
        warehouse.write(
            Write(
                schemas.DIM_TERMINALS,
                history_df,
                WHOLE_TABLE,
                _snapshot_days_metadata(set(merged_days) - {day}),
            )
        )


def delivery_days(staged_df: DataFrame) -> list[date]:
    """Return the distinct file dates in ascending order."""
    return sorted(day for (day,) in staged_df.select("file_date").distinct().collect())


@step_with_scratch()
def load_transactions(warehouse: Warehouse, batch: Batch, unique: bool = True) -> int:
    """Append transactions whose id is not yet in the fact table and return the number of rows written.

    Nearly every row has a new, unique id and is written directly. Only rows with a duplicate or null id are
    materialized for ranking and comparison. The same pass finds over-long values. If a large batch is already
    clustered by day, its on-time rows skip the shuffle into day partitions.

    Args:
        batch: complete deliveries. An existing fact is kept even if an older delivery of its id is loaded later.
        unique: deduplicate by id and quarantine conflicting duplicates. Otherwise all rows of an
            id's first delivery are kept.
    """
    check_load_mode(warehouse, unique)
    target = warehouse.table(schemas.FACT_TRANSACTIONS)
    key = "transaction_id"
    existing_df = _find_redelivered_facts(target, batch.rows)
    existing_ids_df = (
        existing_df.select(key) if unique else existing_df.select(key).distinct()
    )
    total = batch.rows.count()
    duplicate_ids_df = find_duplicate_keys(
        batch.rows.select(key).union(existing_df.select(key)), [key], total
    )
    flagged_df = (
        KeySet(duplicate_ids_df, [key])
        .mark(batch.rows, "is_odd")
        .withColumn("is_odd", F.expr(f"is_odd OR {key} IS NULL"))
    )
    with _tune_scan_splits(batch.rows, total) as is_on_time:
        is_grouped = is_on_time is not None
        is_fast_path = ~F.col("is_odd") & (is_on_time if is_grouped else True)
        candidates_df = materialize(
            flagged_df.filter(
                ~is_fast_path | has_overlong_value(STAGING_TABLE_BY_TARGET[target.spec])
            ),
            "suspect-rows",
        )
        duplicate_or_null_df = candidates_df.filter("is_odd").drop("is_odd")

        deduplicate = unique_facts if unique else first_delivery_facts
        deduplicated_df = deduplicate(
            lookup_join(duplicate_or_null_df, existing_ids_df, key, "left_anti")
        )
        rejected_df = _null_key_rejects(duplicate_or_null_df, key)
        if unique:
            conflicts_df = find_conflicting_duplicates(
                duplicate_or_null_df, deduplicated_df.unionByName(existing_df)
            )
            rejected_df = rejected_df.unionByName(
                conflicts_df.withColumn("reason", F.lit("conflicting_repeat"))
            )
        if is_grouped:
            to_rebalance_df = deduplicated_df.unionByName(
                to_facts(candidates_df.filter(~F.col("is_odd") & ~is_on_time))
            )
            deduplicated_df = (
                to_rebalance_df.withColumn("_day", to_business_day())
                .hint("rebalance", "_day")
                .drop("_day")
            )
        new_facts_df = to_facts(flagged_df.filter(is_fast_path)).unionByName(
            deduplicated_df
        )
        annotated_batch = replace(batch, rows=candidates_df).noting(
            {_UNIQUE_FACTS: unique}
        )
        return _store(
            warehouse,
            target.spec,
            new_facts_df,
            rejected_df,
            annotated_batch,
            is_grouped=is_grouped,
        )


def load_blacklist(warehouse: Warehouse, batch: Batch) -> int:
    """Append new (passport, listing date) pairs and return the number of rows written."""
    spec = schemas.FACT_BLACKLIST
    new_entries_df = null_safe_anti_join(
        build_blacklist_entries(batch.rows), warehouse.read(spec), spec.key
    )
    return _store(
        warehouse,
        spec,
        new_entries_df,
        _null_key_rejects(batch.rows, "passport"),
        batch,
    )


def check_constraints(warehouse: Warehouse, source: Source) -> int:
    """Validate the three feeds and three source tables, write the violations and return their count."""
    violation_dfs = (
        find_violations(source.read(spec), replace(spec, name=EXTRACT_NAMES[spec]))
        for spec in schemas.INPUT_TABLES
    )
    return warehouse.write(
        Write(
            schemas.VIOLATIONS, union_all(violation_dfs), WHOLE_TABLE, is_finding=True
        )
    )[0]


def quarantine_counts(warehouse: Warehouse) -> DataFrame:
    """Count quarantined rows by staging table and rejection reason."""
    rejected_df = union_all(
        warehouse.read(spec.quarantine).select(
            F.lit(spec.name).alias("table_name"), "reason"
        )
        for spec in schemas.INPUT_TABLES
    )
    return rejected_df.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count")
    )


def check_load_mode(warehouse: Warehouse, unique: bool) -> None:
    """Raise ``PresetMismatchError`` if the existing facts were loaded with a different deduplication mode."""
    if (
        warehouse.table(schemas.FACT_TRANSACTIONS).notes.get(_UNIQUE_FACTS, unique)
        != unique
    ):
        raise PresetMismatchError(
            f"{warehouse.location} was loaded under the other preset"
        )


@contextmanager
def _tune_scan_splits(staged_df: DataFrame, total: int) -> Iterator[Column | None]:
    """Temporarily size a large batch's input splits so each can be sorted in memory, regardless of compression.

    Yields a predicate for the on-time rows (those with the most common delivery delay) if they span few days
    per split. Otherwise yields None, and all rows must be shuffled into day partitions.
    """
    if not should_prefilter(total):
        yield None
        return
    num_splits = task_count(staged_df, total, SCAN_ROWS)
    with with_setting(
        staged_df.sparkSession, "spark.sql.files.minPartitionNum", str(num_splits)
    ):
        delay = F.datediff("file_date", to_business_day())
        split_stats_df = staged_df.select(
            F.spark_partition_id().alias("split"),
            to_business_day().alias("day"),
            delay.alias("delay"),
        )
        split_stats_df = materialize(
            split_stats_df.groupBy(*split_stats_df.columns).count(), "days-of-splits"
        )
        max_split_rows = (
            split_stats_df.groupBy("split")
            .agg(F.sum("count").alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )
        delay_stats_df = split_stats_df.groupBy("delay").agg(
            F.sum("count").alias("rows"), F.count("*")
        )
        most_common_delay, row_count, file_count = delay_stats_df.orderBy(
            F.desc("rows")
        ).first()
        is_grouped = max_split_rows <= 2 * SCAN_ROWS and row_count >= max(
            ON_TIME_SHARE * total, FILE_ROWS * file_count
        )
        yield delay.eqNullSafe(most_common_delay) if is_grouped else None


def _find_redelivered_facts(fact_table: Table, staged_df: DataFrame) -> DataFrame:
    """Return the existing facts whose id also appears in the staged rows.

    The full table scan reads only the id column, and only ids that are likely to match are shuffled. The
    other columns are read only from day partitions that contain a match.
    """
    if not fact_table.version:
        return fact_table.empty().drop("transaction_day")
    facts_df = fact_table.read()
    staged_ids = KeySet(
        staged_df.select("transaction_id").distinct(), ["transaction_id"]
    )
    day = F.coalesce(F.col("transaction_day").cast("string"), F.lit("none"))
    matched_days = [
        matched_day
        for (matched_day,) in staged_ids.matches(facts_df)
        .select(day)
        .distinct()
        .collect()
    ]
    return materialize(
        staged_ids.matches(facts_df.filter(day.isin(matched_days))).drop(
            "transaction_day"
        ),
        "known-facts",
    )


def _merged_days(warehouse: Warehouse) -> list[date]:
    """Read the merged snapshot dates from table metadata, since a snapshot with no changes adds no history rows."""
    return list(
        map(
            date.fromisoformat,
            warehouse.table(schemas.DIM_TERMINALS).notes.get(_SNAPSHOT_DAYS, []),
        )
    )


def _snapshot_days_metadata(days: Iterable[date]) -> dict[str, list[str]]:
    return {_SNAPSHOT_DAYS: sorted(set(map(str, days)))}


def _store_history(
    warehouse: Warehouse, versions: DataFrame, batch: Batch, days: Iterable[date]
) -> int:
    annotated_batch = batch.noting(_snapshot_days_metadata(days))
    rejected_df = history.rejected_snapshot_rows(batch.rows)
    return _store(
        warehouse,
        schemas.DIM_TERMINALS,
        versions,
        rejected_df,
        annotated_batch,
        WHOLE_TABLE,
    )


def _null_key_rejects(rows: DataFrame, key: str) -> DataFrame:
    return rows.filter(F.col(key).isNull()).withColumn("reason", F.lit("null_key"))


def _store(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    rejected_df: DataFrame,
    batch: Batch,
    label: str | None = None,
    is_grouped: bool = False,
) -> int:
    staging_spec = STAGING_TABLE_BY_TARGET[spec]
    rejected_count, overlong_count, written_count = warehouse.write(
        Write(staging_spec.quarantine, rejected_df, batch.label, is_finding=True),
        Write(
            staging_spec.overlong,
            find_overlong_values(batch.rows, staging_spec),
            batch.label,
            is_finding=True,
        ),
        Write(spec, rows, label, batch.notes, is_grouped=is_grouped),
    )
    log.info(
        "%s: %d rows written, %d rejected, %d values too long",
        spec.name,
        written_count,
        rejected_count,
        overlong_count,
    )
    return written_count
