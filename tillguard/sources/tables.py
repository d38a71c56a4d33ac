"""Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark's built-in overwrite deletes the old data before writing the new, and its append exposes files one at a time.
Here each write goes to its own folder (a *part*) and becomes visible only when a commit marker references it::

    <warehouse>/<table>/_schema
    <warehouse>/<table>/_commits/<version>
    <warehouse>/<table>/part=<part>/...parquet

Each marker lists all active parts, so readers need only the latest one. Old parts are compacted periodically to keep
the list short. Files are never deleted or modified in place. Only one job at a time may write to a warehouse.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillguard.errors import DataQualityError, SchemaMismatchError
from tillguard.operators.keys import union_all
from tillguard.schemas import FINDING_TABLES, MAIN_TABLES, TableSpec
from tillguard.session import run_concurrently
from tillguard.sources.folders import Folder

WHOLE_TABLE = "whole-table"
# Maximum number of active parts per table. The newest quarter is excluded from compaction.
MAX_PARTS = 32
# Row groups are not splittable, so this caps the amount of data a single task is forced to read.
ROW_GROUP_BYTES = 8 << 20


@dataclass(frozen=True)
class Write:
    """A request to write rows to a table; columns are matched by name.

    Attributes:
        label: idempotency key. A write replaces an earlier one with the same label, which makes retries safe;
            this is guaranteed for at least the table's last eight writes. ``WHOLE_TABLE`` overwrites the
            entire table. Without a label, the rows are appended.
        notes: checkpoint metadata committed atomically with the rows.
        is_finding: whether the rows are data quality findings. In strict mode, any such row fails the job.
        replaces: a SQL predicate. Existing rows that match it are logically deleted.
        is_grouped: whether each task's rows already span only a few table partitions, so no shuffle is needed.
    """

    spec: TableSpec
    rows: DataFrame
    label: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    is_finding: bool = False
    replaces: str | None = None
    is_grouped: bool = False


@dataclass(frozen=True)
class Batch:
    """Input rows that are loaded as one unit.

    Attributes:
        label: identifies the batch, so reloading it does not quarantine its invalid rows twice.
        notes: checkpoint metadata to commit to the target table once the batch is loaded.
    """

    rows: DataFrame
    label: str
    notes: Mapping[str, Any] = field(default_factory=dict)

    def noting(self, notes: Mapping[str, Any]) -> Batch:
        """Return a copy of the batch with additional checkpoint metadata."""
        return replace(self, notes={**self.notes, **notes})


class Part(NamedTuple):
    """Metadata for one folder of data files.

    Attributes:
        version: commit version of the write. A compacted part takes the latest version among its inputs and
            stores each row's original version in ``_version``.
        withdrawn: SQL predicates matching the logically deleted rows.
    """

    name: str = ""
    rows: int = 0
    highest_id: int = 0
    label: str | None = None
    version: int = 0
    withdrawn: tuple[str, ...] = ()


class _CommitMarker(NamedTuple):
    version: int = 0
    parts: Sequence[Part] = ()
    notes: Mapping[str, Any] = {}
    last_id: int = 0


class Table:
    """A warehouse table with a fixed schema. It reads as empty before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        marker_cache: dict[str, _CommitMarker],
    ):
        self.spark = spark
        self.spec = spec
        self.path = f"{location}/{spec.name}"
        self._markers = Folder(spark, f"{self.path}/_commits")
        self._seen = marker_cache

    def create(self) -> None:
        """Store the schema of a new table; raise ``SchemaMismatchError`` if an existing table's schema differs."""
        folder = Folder(self.spark, self.path)
        if not folder.has("_schema"):
            folder.write_text("_schema", self.spec.ddl)
        elif (stored_ddl := folder.read_text("_schema")) != self.spec.ddl:
            raise SchemaMismatchError(
                f"{self.path} holds ({stored_ddl}), not ({self.spec.ddl})"
            )

    @property
    def version(self) -> int:
        """The latest commit version, or 0 before the first commit."""
        return self._latest().version

    @property
    def notes(self) -> Mapping[str, Any]:
        """The table's checkpoint metadata, with the latest committed value for each key."""
        return self._latest().notes

    @property
    def written_rows(self) -> int:
        """The row count from part metadata, without a scan. Includes logically deleted rows until compaction."""
        return sum(part.rows for part in self._latest().parts)

    @property
    def last_id(self) -> int:
        """The highest ``id`` ever committed to the table, never less than 0."""
        return self._latest().last_id

    def read(self, after: int = 0, until: int | None = None) -> DataFrame:
        """Read the table, optionally limited to rows written in the version range ``(after, until]``."""
        parts = (self._latest() if until is None else self._marker(until)).parts
        df = self._scan([part for part in parts if part.version > after])
        return (
            df.filter(f"_version IS NULL OR _version > {after}") if after else df
        ).select(*self.spec.names)

    def exchanged_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added since ``version``. Rewritten rows appear in both."""
        old_parts = self._marker(version).parts
        new_parts = self._latest().parts
        old_by_name, new_by_name = (
            {part.name: part for part in parts} for parts in (old_parts, new_parts)
        )
        removed_dfs = [
            self._scan([part for part in old_parts if part.name not in new_by_name])
        ]
        for part in old_parts:
            if delete_predicates := new_by_name.get(part.name, part).withdrawn[
                len(part.withdrawn) :
            ]:
                removed_dfs.append(
                    self._scan([part]).filter(_any_of(delete_predicates))
                )
        added_df = self._scan(
            [part for part in new_parts if part.name not in old_by_name]
        )
        return union_all(removed_dfs).select(*self.spec.names), added_df.select(
            *self.spec.names
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return (
            self.spark.range(0)
            .selectExpr(*self._typed(dict.fromkeys(self.spec.names, "NULL")))
            .limit(0)
        )

    def unused_paths(self) -> list[str]:
        """Return the paths of replaced, compacted and uncommitted parts, for a retention job to delete."""
        active_paths = {self._part_path(part.name) for part in self._latest().parts}
        paths = (
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names()
            if name.startswith("part=")
        )
        return [path for path in paths if path not in active_paths]

    def write_part(
        self, rows: DataFrame, *extra_columns: str, is_grouped: bool = False
    ) -> Part:
        """Write rows to a new part, which stays invisible to readers until it is committed."""
        self.create()
        spec, input_columns = self.spec, set(rows.columns)
        defaults = {
            name: sql
            for name, sql in spec.defaults.items()
            if name not in input_columns
        }
        rows = rows.selectExpr(*self._typed(defaults), *extra_columns)
        layout_columns = [name for name in (spec.partition_by, spec.cluster_by) if name]
        if layout_columns and not is_grouped:
            # Unlike repartition, the rebalance hint splits skewed partitions across tasks.
            rows = rows.hint("rebalance", layout_columns[-1])
        metrics = Observation()
        max_id = F.max("id" if "id" in spec.columns else F.lit(0))
        rows = rows.observe(
            metrics, F.count("*").alias("rows"), max_id.alias("highest_id")
        )
        if layout_columns:
            rows = rows.sortWithinPartitions(*layout_columns, *spec.sort_by)
        name = f"p{uuid.uuid4().hex[:15]}"
        writer = rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        writer.parquet(
            self._part_path(name), partitionBy=spec.partition_by, compression="zstd"
        )
        return Part(name, metrics.get["rows"], metrics.get["highest_id"] or 0)

    def commit(
        self,
        part: Part,
        label: str | None,
        notes: Mapping[str, Any],
        replaces: str | None = None,
    ) -> None:
        """Commit a written part, making it visible to readers; see :class:`Write`."""
        prev = self._latest()
        parts = [
            old
            for old in prev.parts
            if not label or label not in (old.label, WHOLE_TABLE)
        ]
        if replaces:
            parts = [
                old._replace(withdrawn=tuple(dict.fromkeys([*old.withdrawn, replaces])))
                for old in parts
            ]
        if part.rows:
            parts.append(part._replace(label=label, version=prev.version + 1))
        if len(parts) > MAX_PARTS:
            parts = self._with_old_parts_merged(parts)
        marker = _CommitMarker(
            prev.version + 1,
            parts,
            {**prev.notes, **notes},
            max(prev.last_id, part.highest_id),
        )
        self._markers.write_text(str(marker.version), json.dumps(marker._asdict()))

    def note(self, notes: Mapping[str, Any]) -> None:
        """Commit checkpoint metadata without writing any rows."""
        self.commit(Part(), None, notes)

    def withdraw(self, label: str) -> None:
        """Logically delete the rows written with this label, if any."""
        if any(part.label == label for part in self._latest().parts):
            self.commit(Part(), label, {})

    def _latest(self) -> _CommitMarker:
        """Find the latest commit marker by exponential search from the cached version.

        Versions are contiguous, so no directory listing is needed.
        """
        cached = self._seen.get(self.path, _CommitMarker())
        version, step = cached.version, 1
        while self._markers.has(str(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._markers.has(str(version + step))
        if version != cached.version:
            cached = self._seen[self.path] = self._marker(version)
        return cached

    def _marker(self, version: int) -> _CommitMarker:
        marker = (
            _CommitMarker(**json.loads(self._markers.read_text(str(version))))
            if version
            else _CommitMarker()
        )
        return marker._replace(
            parts=[Part(*fields, tuple(deletes)) for *fields, deletes in marker.parts]
        )

    def _scan(self, parts: Sequence[Part]) -> DataFrame:
        if not parts:
            return self.empty().withColumn("_version", F.lit(None).cast("bigint"))
        paths = defaultdict(list)
        for part in parts:
            paths[part.withdrawn].append(self._part_path(part.name))
        reader = self.spark.read.schema(f"{self.spec.ddl}, _version bigint").option(
            "basePath", self.path
        )
        scans = (
            reader.parquet(*group).filter(f"{_any_of(deletes)} IS NOT TRUE")
            for deletes, group in paths.items()
        )
        return union_all(scans).drop("part")

    def _with_old_parts_merged(self, parts: list[Part]) -> list[Part]:
        """Compact older parts into one and return the updated part list.

        To limit write amplification, a large part is included only when the newer parts being compacted have at
        least as many rows in total.
        """
        end = len(parts) - MAX_PARTS // 4
        start = end - max(2, MAX_PARTS // 4)
        while start and parts[start - 1].rows <= sum(
            part.rows for part in parts[start:end]
        ):
            start -= 1
        df = union_all(
            self._scan([part]).fillna({"_version": part.version})
            for part in parts[start:end]
        )
        compacted = self.write_part(df.hint("rebalance"), "_version")._replace(
            version=parts[end - 1].version
        )
        return [*parts[:start], compacted, *parts[end:]]

    def _part_path(self, part_name: str) -> str:
        return f"{self.path}/part={part_name}"

    def _typed(self, exprs: Mapping[str, str]) -> list[str]:
        return [
            f"CAST({exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        ]


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root location.

    Attributes:
        strict: fail fast on any failed file or invalid row instead of quarantining it and continuing.
        before_commit: hook called after :meth:`write` has written its parts. If it raises, nothing is committed.
    """

    spark: SparkSession
    location: str
    strict: bool = False
    before_commit: Callable[[], Any] | None = None
    _seen: dict[str, _CommitMarker] = field(
        default_factory=dict, repr=False, compare=False
    )

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.location, spec, self._seen)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self, specs: Iterable[TableSpec] = MAIN_TABLES) -> None:
        """Create any missing tables. Existing tables keep their data."""
        for spec in specs:
            self.table(spec).create()

    def register_views(
        self, specs: Iterable[TableSpec] = MAIN_TABLES + FINDING_TABLES
    ) -> None:
        """Register each table's current snapshot as a temporary view of the same name for ``spark.sql``."""
        for spec in specs:
            self.read(spec).createOrReplaceTempView(spec.name)

    def as_it_is(self, specs: Iterable[TableSpec]) -> WarehouseSnapshot:
        """Return a snapshot of the given tables at their current versions, unaffected by later writes."""
        return WarehouseSnapshot(
            self, {spec.name: self.table(spec).version for spec in specs}
        )

    def progress(self, source: TableSpec, target: TableSpec) -> int:
        """Return the last version of ``source`` processed into ``target``."""
        return self.table(target).notes.get(source.name, 0)

    def backlog(self, source: TableSpec, target: TableSpec) -> Batch | None:
        """Return the rows added to ``source`` since ``target``'s checkpoint, or None if there are no new commits."""
        table = self.table(source)
        offset = self.progress(source, target)
        latest = table.version
        return (
            Batch(table.read(offset, latest), f"after-{offset}", {source.name: latest})
            if latest > offset
            else None
        )

    def append(self, spec: TableSpec, rows: DataFrame) -> int:
        """Append rows to a table and return the number of rows written."""
        return self.write(Write(spec, rows))[0]

    def replace(self, spec: TableSpec, rows: DataFrame) -> int:
        """Overwrite a table and return the number of rows written."""
        return self.write(Write(spec, rows, WHOLE_TABLE))[0]

    def write(self, *writes: Write) -> list[int]:
        """Run writes concurrently, commit them in the given order and return their row counts.

        If any write fails, none is committed. Pass the write that marks a step as complete last. In strict
        mode, any data quality finding fails the job: the findings are committed, but the other writes are not.
        """
        tables = [self.table(write.spec) for write in writes]
        write_tasks = (
            partial(table.write_part, write.rows, is_grouped=write.is_grouped)
            for table, write in zip(tables, writes)
        )
        parts = run_concurrently(self.spark, *write_tasks)
        if self.before_commit:
            self.before_commit()
        findings = {
            write.spec.name: part.rows
            for write, part in zip(writes, parts)
            if write.is_finding and part.rows
        }
        should_abort = self.strict and bool(findings)
        for table, write, part in zip(tables, writes, parts):
            if write.is_finding or not should_abort:
                table.commit(part, write.label, write.notes, write.replaces)
        if should_abort:
            raise DataQualityError(
                f"stopped by offending rows, which are listed in these tables: {findings}"
            )
        return [part.rows for part in parts]


@dataclass(frozen=True)
class WarehouseSnapshot:
    """Warehouse tables pinned to ``versions``, keyed by table name. Readable until their parts are cleaned up."""

    warehouse: Warehouse
    versions: Mapping[str, int]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.warehouse.table(spec).read(until=self.versions[spec.name])


def _any_of(predicates: Sequence[str]) -> str:
    return (
        "("
        + " OR ".join(["false", *(f"({predicate})" for predicate in predicates)])
        + ")"
    )
