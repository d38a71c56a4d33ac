"""Terminal history as a slowly changing dimension (SCD Type 2), built from full daily snapshots.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive). A terminal that disappears
from the snapshots gets a soft-delete version with ``deleted_flg`` set, so its history has no gaps. After
:func:`snapshot_rows` a terminal has at most one row per day, so the number of days bounds every window partition.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions.times import to_business_day
from tillguard.operators.key_sets import (
    KeySet,
    should_prefilter,
    find_duplicate_keys,
    task_count,
)
from tillguard.operators.keys import first_per_key, lookup_join, find_duplicate_rows
from tillguard.operators.timelines import TASK_ROWS
from tillguard.schemas import DIM_TERMINALS, OPEN_END, TERMINAL_COLUMNS
from tillguard.scratch import materialize, materialize_with_metrics

ATTRIBUTES = ("terminal_type", "terminal_city", "terminal_address")
# Sort order for deduplicating a terminal that appears more than once in a snapshot.
TIE_BREAK_COLUMNS = ("terminal_city", "terminal_type", "terminal_address")
# Maximum number of terminals for which the city code lookup is broadcast.
CODED_TERMINALS = 2_000_000
_SNAPSHOT_KEY = ("terminal_id", "file_date")


def is_open() -> Column:
    """Return a predicate matching each terminal's current version."""
    return F.col("effective_to") == F.lit(OPEN_END)


def in_service_on(day: Column) -> Column:
    """Return a predicate matching non-deleted versions valid on ``day``. Open versions never expire."""
    return (
        ~F.col("deleted_flg")
        & (F.col("effective_from") <= day)
        & ((day < F.col("effective_to")) | is_open())
    )


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Deduplicate to one row per terminal and snapshot, dropping null ids.

    For large tables, only potential duplicates are ranked. Rows that differ only by date are combined within each
    task before the shuffle. The result is then partitioned by terminal, so per-terminal windows need no extra shuffle.
    """
    rows = _drop_null_ids(snapshots)
    total = snapshots.count()
    if not should_prefilter(total):
        return _preferred(rows)
    flagged = _duplicate_key_set(rows, total).mark(rows, "_is_contested")
    is_potential_duplicate = F.expr("_is_contested OR file_date IS NULL")
    unique_rows = (
        flagged.filter(~is_potential_duplicate)
        .groupBy(*TERMINAL_COLUMNS)
        .agg(F.collect_list("file_date").alias("days"))
    )
    deduplicated = _preferred(flagged.filter(is_potential_duplicate)).select(
        *TERMINAL_COLUMNS, F.array("file_date").alias("days")
    )
    repartitioned = unique_rows.union(deduplicated).repartition(
        task_count(rows, total, TASK_ROWS), "terminal_id"
    )
    return repartitioned.select(*TERMINAL_COLUMNS, F.explode("days").alias("file_date"))


def rejected_snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows dropped by :func:`snapshot_rows`, each with its ``reason``."""
    rows = _drop_null_ids(snapshots)
    total = snapshots.count()
    duplicates = (
        _duplicate_key_set(rows, total).matches(rows)
        if should_prefilter(total)
        else find_duplicate_rows(rows, _SNAPSHOT_KEY)
    )
    rejected_duplicates = duplicates.exceptAll(_preferred(duplicates)).withColumn(
        "reason", F.lit("repeated_key")
    )
    null_key_rows = snapshots.filter("terminal_id IS NULL").select(
        *rows.columns, F.lit("null_key").alias("reason")
    )
    return rejected_duplicates.unionByName(null_key_rows)


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the most recent snapshot."""
    latest_date = snapshots.agg(F.max("file_date").alias("latest"))
    return snapshots.join(
        F.broadcast(latest_date), F.expr("file_date = latest"), "left_semi"
    )


def first_seen_versions(snapshots: DataFrame) -> DataFrame:
    """Build one open version per terminal from the earliest snapshot that contains it."""
    earliest_rows = first_per_key(
        _drop_null_ids(snapshots), ["terminal_id"], ["file_date", *TIE_BREAK_COLUMNS]
    )
    return earliest_rows.select(
        *TERMINAL_COLUMNS,
        F.col("file_date").alias("effective_from"),
        F.lit(OPEN_END).alias("effective_to"),
        F.lit(False).alias("deleted_flg"),
    )


def find_unknown_terminals(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    """Return the snapshot rows of terminals that have no open version, excluding rows with a null id."""
    unknown_ids = snapshots.select("terminal_id").subtract(
        history.filter(is_open()).select("terminal_id")
    )
    return lookup_join(snapshots, unknown_ids, "terminal_id", "left_semi")


def full_history(snapshots: DataFrame, days: Sequence[date] | None = None) -> DataFrame:
    """Build the full version history from snapshots, covering inserts, updates, deletes and reinserts.

    Pass the sorted snapshot dates as ``days`` to avoid querying for them.
    """
    return _with_end_dates(_version_starts(_with_next_snapshot_date(snapshots, days)))


def extend_history(
    history: DataFrame, snapshots: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Merge the ``snapshots`` for ``days`` into the history. They must include every snapshot from ``days[0]`` onward.

    Existing changes for those days are rolled back first, so the merge is idempotent. The open versions serve as
    the baseline in place of earlier snapshots; closed versions are not shuffled.
    """
    base_history = history_before(history, days[0])
    current = base_history.filter(is_open()).drop("effective_to")
    last_seen = current.filter("NOT deleted_flg").select(
        *TERMINAL_COLUMNS,
        F.col("effective_from").alias("file_date"),
        F.lit(days[0]).alias("next_date"),
    )
    version_starts = _version_starts(
        last_seen.unionByName(_with_next_snapshot_date(snapshots, days))
    )
    return base_history.filter(~is_open()).unionByName(
        _with_end_dates(version_starts.unionByName(current.filter("deleted_flg")))
    )


def amend_history(
    history: DataFrame,
    merged_days: Sequence[date],
    rows: DataFrame,
    days: Sequence[date],
) -> DataFrame:
    """Merge new or late-arriving snapshot ``rows`` for ``days`` into the history built from ``merged_days``.

    Previously merged snapshots are reconstructed from the history instead of being read again. If all ``days``
    are already merged, terminals that do not appear in ``rows`` keep their versions unchanged.
    """
    replay_days = [day for day in merged_days if day >= days[0]]
    incoming_ids = rows.select("terminal_id").distinct()
    if set(days) <= set(merged_days):
        affected, unaffected = (
            lookup_join(history, incoming_ids, "terminal_id", how)
            for how in ("left_semi", "left_anti")
        )
    else:
        affected, unaffected = history, history.limit(0)
    snapshots = _reconstruct_snapshots(affected, replay_days).unionByName(
        _drop_null_ids(rows)
    )
    return unaffected.unionByName(
        extend_history(affected, snapshots, sorted({*replay_days, *days}))
    )


def history_without_snapshot(
    history: DataFrame, merged_days: Sequence[date], day: date
) -> DataFrame:
    """Rebuild the history of ``merged_days`` without the snapshot for ``day``."""
    base_history = history_before(history, day)
    later_days = [merged_day for merged_day in merged_days if merged_day > day]
    return (
        extend_history(
            base_history, _reconstruct_snapshots(history, later_days), later_days
        )
        if later_days
        else base_history
    )


def history_before(history: DataFrame, day: date) -> DataFrame:
    """Roll the history back to its state before any snapshot dated ``day`` or later was applied."""
    effective_to = F.when(
        F.col("effective_to") < F.lit(day), F.col("effective_to")
    ).otherwise(F.lit(OPEN_END))
    return history.filter(F.col("effective_from") < F.lit(day)).withColumn(
        "effective_to", effective_to
    )


def versions_changed_on(history: DataFrame, day: date | None) -> DataFrame:
    """Return the versions opened or closed by the snapshot for ``day``, labelled with their ``merge_action``."""
    snapshot_date = F.lit(day)
    action = F.when(F.col("effective_from") == snapshot_date, "opened").when(
        F.col("effective_to") == snapshot_date, "closed"
    )
    return history.withColumn("merge_action", action).filter("merge_action IS NOT NULL")


def terminals_on(history: DataFrame, day: date) -> DataFrame:
    """Return the terminals in service on ``day``, with an ``is_current`` flag for each version."""
    return (
        history.filter(in_service_on(F.lit(day)))
        .drop("deleted_flg")
        .withColumn("is_current", is_open())
    )


def with_terminal(
    facts: DataFrame,
    history: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    how: str = "inner",
) -> DataFrame:
    """Add the terminal's attributes as of each transaction's business day, using a point-in-time join."""
    validity_columns = ["effective_from", "effective_to", "deleted_flg"]
    versions = history.selectExpr(
        "terminal_id AS terminal", *validity_columns, *attributes
    )
    return lookup_join(
        facts, versions, "terminal", how, in_service_on(to_business_day())
    ).drop(*validity_columns)


def with_city(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add the ``city`` in which each transaction was made, or null if it is unknown."""
    return with_terminal(facts, history, ["terminal_city"], "left").withColumnRenamed(
        "terminal_city", "city"
    )


def with_city_code(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``city_code`` without shuffling the facts. Facts with the same code are never in different cities.

    The code is null for terminals that are unknown or have ever changed city, and for all facts if the lookup
    exceeds ``CODED_TERMINALS`` rows.
    """
    cities = (
        history.select("terminal_city")
        .distinct()
        .withColumn("city_code", F.monotonically_increasing_id())
    )
    versions = lookup_join(history, materialize(cities, "cities"), "terminal_city")
    unambiguous_code = F.expr(
        "if(min(city_code) = max(city_code), min(city_code), NULL) AS city_code"
    )
    codes = (
        versions.groupBy(F.hash("terminal_id").alias("_terminal_hash"))
        .agg(unambiguous_code)
        .dropna()
    )
    codes, metrics = materialize_with_metrics(
        codes, "city-codes", terminals=F.count("*")
    )
    if metrics["terminals"] > CODED_TERMINALS:
        return facts.withColumn("city_code", F.lit(None).cast("bigint"))
    return facts.join(
        F.broadcast(codes), F.hash("terminal") == F.col("_terminal_hash"), "left"
    ).drop("_terminal_hash")


def _drop_null_ids(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter("terminal_id IS NOT NULL").select(
        *TERMINAL_COLUMNS, "file_date"
    )


def _preferred(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, _SNAPSHOT_KEY, TIE_BREAK_COLUMNS)


def _duplicate_key_set(rows: DataFrame, total: int) -> KeySet:
    return KeySet(find_duplicate_keys(rows, _SNAPSHOT_KEY, total), _SNAPSHOT_KEY)


def _reconstruct_snapshots(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Reconstruct the snapshot rows for previously merged ``days`` from the history."""
    daily_versions = history.withColumn(
        "file_date", F.explode(_date_array_literal(days))
    )
    return _drop_null_ids(
        daily_versions.filter(in_service_on(F.col("file_date")) & F.lit(bool(days)))
    )


def _date_array_literal(days: Sequence[date]) -> Column:
    return F.from_json(F.lit(json.dumps(list(days), default=str)), "array<date>")


def _with_next_snapshot_date(
    snapshots: DataFrame, known_days: Sequence[date] | None
) -> DataFrame:
    """Deduplicate the snapshot rows and add ``next_date``, the date of the following snapshot."""
    if known_days is not None:
        next_index = F.array_position(
            _date_array_literal(known_days), F.col("file_date")
        ).cast("int")
        return snapshot_rows(snapshots).withColumn(
            "next_date", F.get(_date_array_literal(known_days), next_index)
        )
    days = (
        snapshots.select("file_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("file_date")).alias("days"))
    )
    calendar = days.selectExpr(
        "inline(transform(days, (day, i) -> (day AS file_date, get(days, i + 1) AS next_date)))"
    )
    # Safe to broadcast: the calendar has at most one row per day, regardless of the number of terminals.
    return snapshot_rows(snapshots).join(F.broadcast(calendar), "file_date")


def _version_starts(snapshots: DataFrame) -> DataFrame:
    """Detect changes between consecutive snapshots and return the resulting versions, without end dates."""
    terminal_window = Window.partitionBy("terminal_id").orderBy("file_date")
    attributes = F.struct(*ATTRIBUTES)
    in_previous_snapshot = (
        F.lag("next_date").over(terminal_window).eqNullSafe(F.col("file_date"))
    )
    is_unchanged = F.lag(attributes).over(terminal_window).eqNullSafe(attributes)
    in_next_snapshot = (
        F.lead("file_date").over(terminal_window).eqNullSafe(F.col("next_date"))
    )
    return (
        snapshots.select(
            *TERMINAL_COLUMNS,
            F.when(~(in_previous_snapshot & is_unchanged), F.col("file_date")).alias(
                "opened_on"
            ),
            F.when(~in_next_snapshot, F.col("next_date")).alias("deleted_on"),
        )
        .selectExpr(
            *TERMINAL_COLUMNS,
            "stack(2, opened_on, false, deleted_on, true) AS (effective_from, deleted_flg)",
        )
        .filter("effective_from IS NOT NULL")
    )


def _with_end_dates(versions: DataFrame) -> DataFrame:
    """Set ``effective_to`` to the next version's start date, or to ``OPEN_END`` for the latest version."""
    next_start = F.lead("effective_from").over(
        Window.partitionBy("terminal_id").orderBy("effective_from")
    )
    return versions.withColumn(
        "effective_to", F.coalesce(next_start, F.lit(OPEN_END))
    ).select(*DIM_TERMINALS.names)
