"""Exact, skew-tolerant window calculations over each key's time-ordered rows.

A plain window sends a settlement card's entire history to one task. Here the few hot keys are split into time
slices of roughly equal size; other keys are not split. A slice gets its preceding context in one of two ways:

* If the lookback is shorter than a slice, the slices overlap by the lookback.
* Otherwise each slice receives a small carry-over summary: the preceding rows, counts per timestamp, or a total.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise
from typing import Protocol

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.functions.times import epoch_micros, to_micros
from tillguard.operators.key_sets import (
    COARSE_KEYS_PER_BLOCK,
    KeySet,
    should_prefilter,
    task_count,
)
from tillguard.scratch import materialize

# Slice size scales with the table to target this many slices, within the min and max. The setting overrides it.
USUAL_SLICES = 20_000
MIN_SLICE_ROWS = 16_000
MAX_SLICE_ROWS = 4_000_000
SLICE_ROWS_SETTING = "spark.tillguard.sliceRows"
SAMPLES_PER_SLICE = 20
# A key is treated as hot and split once it fills this many slices.
BUSY_SLICES = 4
# A task buffers its rows once per window sort order, so large tables are partitioned by row count, not bytes.
TASK_ROWS = 400_000


class Measure(Protocol):
    """A window calculation over the rows preceding each row of a timeline.

    Input rows have their timestamp in microseconds in ``_at`` and their slice index in ``_slice``.
    """

    @property
    def reach(self) -> timedelta | None:
        """The required lookback, or None if unbounded."""

    def carried(self, hot_rows: DataFrame, timelines: Timelines) -> DataFrame:
        """Build carry-over rows summarizing earlier slices for each hot key slice, optionally in ``_carried``."""

    def columns(self, timelines: Timelines, is_carryover: Column) -> dict[str, Column]:
        """Return the result columns. ``is_carryover`` is true on this measure's carry-over rows, null on real rows."""


@dataclass(frozen=True)
class Timelines:
    """Slice boundaries for the timelines of ``key``. They affect how work is distributed, never the result.

    Attributes:
        tie: the string column used as a tiebreaker for equal timestamps.
        busy_keys: the hot keys, which are split into slices.
        cuts: ascending slice start times, in microseconds.
        tie_cuts: extra (time, ``tie``) boundaries within timestamps that have more rows than fit in a slice.
        total: the approximate row count, or 0 if unknown.
    """

    key: str
    time: str
    tie: str = "transaction_id"
    busy_keys: tuple[str, ...] = ()
    cuts: tuple[float, ...] = ()
    tie_cuts: tuple[tuple[int, str], ...] = ()
    total: int = 0

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        key: str,
        time: str,
        tie: str = "transaction_id",
        slice_rows: int | None = None,
        total: int | None = None,
    ) -> Timelines:
        """Estimate hot keys and slice boundaries from a sample, collecting only one row per slice to the driver.

        ``rows`` is scanned up to three times, so it should be materialized, and have the same distribution as the
        data to be processed. Passing an approximate ``total`` avoids a count.
        """
        total = rows.count() if total is None else total
        default_slice_rows = min(
            max(MIN_SLICE_ROWS, total // USUAL_SLICES), MAX_SLICE_ROWS
        )
        slice_rows = slice_rows or int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(default_slice_rows))
        )
        if total < BUSY_SLICES * slice_rows:
            return cls(key, time, tie, total=total)
        per_slice = min(SAMPLES_PER_SLICE, slice_rows)
        sample_cols = (
            key,
            epoch_micros(time).alias("_at"),
            F.coalesce(tie, F.lit("")).alias(tie),
        )
        sample = (
            rows.sample(per_slice / slice_rows, seed=0)
            .select(*sample_cols)
            .dropna(subset=[key, "_at"])
        )
        hot = [
            row[key]
            for row in sample.groupBy(key)
            .count()
            .filter(f"count >= {BUSY_SLICES * per_slice}")
            .collect()
        ]
        if not hot:
            return cls(key, time, tie, total=total)

        hot_sample = materialize(
            sample.filter(F.col(key).isin(hot)).drop(key), "sample"
        ).orderBy("_at", tie)
        # The lower 33 bits of this id are the row index within each sorted partition.
        numbered = hot_sample.withColumn(
            "_number", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) + 1
        )
        starts = sorted(
            map(
                tuple,
                numbered.filter(f"_number % {per_slice} = 0").drop("_number").collect(),
            )
        )
        bounds = {float(at) for at, _ in starts}
        tie_bounds = {
            bound
            for prev, start in pairwise(starts)
            if start[0] == prev[0]
            for bound in (prev, start)
        }
        return cls(
            key,
            time,
            tie,
            tuple(sorted(hot)),
            tuple(sorted(bounds)),
            tuple(sorted(tie_bounds)),
            total,
        )

    def annotate(
        self,
        rows: DataFrame,
        *measures: Measure,
        keep_unplaced: bool = False,
        keep_slice: bool = False,
    ) -> DataFrame:
        """Add the measures' columns to ``rows``, shuffling the rows once for all measures.

        Rows with a null key or timestamp belong to no timeline. They are dropped, or with ``keep_unplaced``
        distributed across all tasks with null measures. ``keep_slice`` retains ``_slice``, so a later window
        partitioned by key and slice needs no shuffle.
        """
        sliced = self.slices(rows, *measures, keep_unplaced=keep_unplaced)
        measure_cols = {
            name: F.when(self._is_placed(), value) if keep_unplaced else value
            for index, measure in enumerate(measures)
            for name, value in measure.columns(
                self, F.col("_stands_in_for") == index
            ).items()
        }
        output_cols = [
            *rows.columns,
            *measure_cols,
            *(["_slice"] if keep_slice else []),
        ]
        return (
            sliced.withColumns(measure_cols).filter("_is_own").selectExpr(*output_cols)
        )

    def slices(
        self, rows: DataFrame, *measures: Measure, keep_unplaced: bool = False
    ) -> DataFrame:
        """Assign rows to slices for :meth:`annotate`. For large inputs, each slice is placed in a single partition.

        Carry-over rows hold their measure's index in ``_stands_in_for``. Null keys or timestamps get negative slices.
        """
        is_valid = self._is_placed()
        timestamped = rows.withColumn("_at", epoch_micros(self.time))
        df = self._sliced(
            timestamped if keep_unplaced else timestamped.filter(is_valid),
            is_valid,
            measures,
        )
        if keep_unplaced:
            salt = -1 - F.pmod(F.hash(self.tie, self.time), F.lit(USUAL_SLICES))
            df = df.withColumn(
                "_slice",
                F.when(F.col("_is_own") & ~is_valid, salt).otherwise(F.col("_slice")),
            )
        if self.busy_keys or should_prefilter(self.total):
            # Existing partitioning by key alone would satisfy the windows and leave a hot key in one task.
            # If all rows are in slice 0, however, Spark drops that constant from the window spec.
            df = self._dealt(
                df, self.key, *(["_slice"] if self.busy_keys or keep_unplaced else [])
            )
        return df

    def mark_close(
        self, rows: DataFrame, reach: timedelta, attributes: DataFrame | None = None
    ) -> DataFrame:
        """Drop null keys and add ``is_close``, false only if no other row with the same key is within ``reach``.

        Only timestamps and key hashes are shuffled; a filter built from the close ones then flags the rows map-side.
        All rows of hot keys are flagged, as are a few false positives. Rows with a null timestamp never are.

        Args:
            attributes: the rows' key and timestamp, plus a few small columns to compare. Rows that match on all
                compared columns do not count as close to each other. Nulls never match.
        """
        lookup_cols = {"_key_hash": F.hash(self.key), "_at": epoch_micros(self.time)}
        keyed = rows.filter(F.col(self.key).isNotNull()).withColumns(lookup_cols)
        has_time = F.col(self.time).isNotNull()
        is_hot = self._is_busy() if self.busy_keys else F.lit(False)
        attributes = (
            rows.select(self.key, self.time) if attributes is None else attributes
        )
        attr_cols = [
            name for name in attributes.columns if name not in (self.key, self.time)
        ]
        narrow = (
            attributes.filter(self._is_placed() & ~is_hot)
            .withColumns(lookup_cols)
            .select(*lookup_cols, *attr_cols)
        )
        close = _with_differing_neighbour_times(
            self._dealt(narrow, "_key_hash"), attr_cols
        ).filter(
            f"least(_at - _before, _after - _at) <= {to_micros(reach)} AND _opens_instant"
        )
        # Comparing attributes leaves fewer close rows, so a more selective Bloom filter takes no extra space.
        keys_per_block = (
            COARSE_KEYS_PER_BLOCK // 2 if attr_cols else COARSE_KEYS_PER_BLOCK
        )
        flagged = KeySet(
            close.select(*lookup_cols), list(lookup_cols), keys_per_block
        ).mark(keyed, "is_close")
        return flagged.withColumn(
            "is_close", has_time & (is_hot | F.col("is_close"))
        ).drop(*lookup_cols)

    def without_lone_rows(self, rows: DataFrame, reach: timedelta) -> DataFrame:
        """Keep at least the rows with a same-key neighbour within ``reach``. Small tables are returned unfiltered."""
        if not should_prefilter(self.total):
            return rows
        return self.mark_close(rows, reach).filter("is_close").drop("is_close")

    def apart(
        self, rows: DataFrame, transform: Callable[[DataFrame, Timelines], DataFrame]
    ) -> DataFrame:
        """Apply a multi-step transform to hot and regular keys separately, and union the results.

        Regular keys keep the same partitioning throughout, so only hot keys are shuffled at each step.
        """
        regular_rows = rows.filter(~self._is_busy()) if self.busy_keys else rows
        if should_prefilter(self.total):
            regular_rows = self._dealt(regular_rows, self.key)
        results = transform(regular_rows, Timelines(self.key, self.time, self.tie))
        return (
            results.unionByName(transform(rows.filter(self._is_busy()), self))
            if self.busy_keys
            else results
        )

    def with_slice(
        self, rows: DataFrame, name: str, offset: timedelta | None = None
    ) -> DataFrame:
        """Add the row's slice index, or that of the last slice starting at or before its timestamp plus ``offset``."""
        if not self.busy_keys:
            return rows.withColumn(name, F.lit(0))
        at = F.col("_at") + to_micros(offset or timedelta(0))
        position = F.coalesce(
            F.when(self._is_busy(), at.cast("double")), F.lit(-math.inf)
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol="_position",
            outputCol=name,
        )
        index = F.col(name).cast("int")
        if self.tie_cuts:
            tie = F.col(self.tie) if offset is None else F.lit(None)
            index += F.when(self._is_busy(), self._tie_cuts_passed(at, tie)).otherwise(
                0
            )
        return (
            bucketizer.transform(rows.withColumn("_position", position))
            .withColumn(name, index)
            .drop("_position")
        )

    def _dealt(self, rows: DataFrame, *partition_cols: str) -> DataFrame:
        if not should_prefilter(self.total):
            return rows.repartition(*partition_cols)
        return rows.repartition(
            task_count(rows, self.total, TASK_ROWS), *partition_cols
        )

    def _sliced(
        self, timestamped: DataFrame, is_valid: Column, measures: Sequence[Measure]
    ) -> DataFrame:
        """Assign rows to slices, and give each slice overlap or carry-over rows from the earlier ones."""
        df = timestamped.selectExpr(
            "*",
            "true AS _is_own",
            "int(NULL) AS _stands_in_for",
            "bigint(NULL) AS _carried",
        )
        if not self.busy_keys:
            return self.with_slice(df, "_slice")
        lookbacks = [measure.reach for measure in measures]
        min_two_slice_span = min(
            (end - start for start, end in zip(self.cuts, self.cuts[2:])),
            default=math.inf,
        )
        if (
            None not in lookbacks
            and to_micros(max(lookbacks)) < min_two_slice_span
            and not self.tie_cuts
        ):
            copies = self.with_slice(
                self.with_slice(df, "_slice"), "_last_slice", max(lookbacks)
            ).selectExpr("*", "explode(sequence(_slice, _last_slice)) AS _copied_to")
            return copies.withColumns(
                {
                    "_is_own": F.expr("_copied_to = _slice"),
                    "_slice": F.col("_copied_to"),
                }
            )

        # Every summary reads the hot keys' rows, so materialize them to compute the rows and their slices only once.
        is_hot = is_valid & self._is_busy()
        hot_rows = materialize(
            self.with_slice(df.filter(is_hot), "_slice"), "busy-rows"
        )
        df = df.filter(~is_hot).withColumn("_slice", F.lit(0)).unionByName(hot_rows)
        for index, measure in enumerate(measures):
            carryover_rows = measure.carried(hot_rows, self).withColumn(
                "_stands_in_for", F.lit(index)
            )
            df = df.unionByName(carryover_rows, allowMissingColumns=True)
        return df

    def _tie_cuts_passed(self, at: Column, tie: Column) -> Column:
        """Count the tiebreaker boundaries at or before ``(at, tie)``. A null ``tie`` sorts last in its timestamp."""
        bounds_json = json.dumps(
            [
                {"at": bound_at, "tie": bound_tie}
                for bound_at, bound_tie in self.tie_cuts
            ]
        )
        bounds = F.from_json(
            F.lit(bounds_json), "array<struct<at: bigint, tie: string>>"
        )
        return F.size(
            F.filter(
                bounds,
                lambda b: (b.at < at)
                | ((b.at == at) & (tie.isNull() | (b.tie <= tie))),
            )
        )

    def _is_placed(self) -> Column:
        return F.expr(f"{self.key} IS NOT NULL AND {self.time} IS NOT NULL")

    def _is_busy(self) -> Column:
        return F.col(self.key).isin(*self.busy_keys)


def _with_differing_neighbour_times(
    rows: DataFrame, attr_cols: Sequence[str]
) -> DataFrame:
    """Add ``_before`` and ``_after``: timestamps of the nearest rows that differ in any of ``attr_cols``, if given."""
    window = Window.partitionBy("_key_hash").orderBy("_at")
    at = F.col("_at")
    adjacent_cols = {"_opens_instant": ~F.lag(at).over(window).eqNullSafe(at)}
    for name, offset_fn in (("_before", F.lag), ("_after", F.lead)):
        attrs_match = F.lit(bool(attr_cols))
        for attr in attr_cols:
            attrs_match &= offset_fn(attr).over(window) == F.col(attr)
        adjacent_cols[name] = F.when(attrs_match, None).otherwise(
            offset_fn(at).over(window)
        )
    # Within a run of matching rows, the nearest differing rows border the run, so fill forward and backward.
    filled_cols = {
        "_before": F.max("_before").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        "_after": F.expr(
            "coalesce(_after, lead(_after) IGNORE NULLS OVER (PARTITION BY _key_hash ORDER BY _at))"
        ),
    }
    return (
        rows.withColumns(adjacent_cols).withColumns(filled_cols)
        if attr_cols
        else rows.withColumns(adjacent_cols)
    )


def previous(column: str, offset: int = 1) -> str:
    """Return the name :class:`Predecessors` gives to ``column`` lagged by ``offset`` rows."""
    return f"{column}_back_{offset}" if offset else column


@dataclass(frozen=True)
class Predecessors:
    """Lagged ``values`` from the ``depth`` rows preceding each row; see :func:`previous` for the column names.

    ``then_by`` orders rows with equal timestamp and tiebreaker. If ``reach`` is set, older values may be null.
    """

    values: Sequence[str]
    depth: int = 1
    then_by: Sequence[str] = ()
    reach: timedelta | None = None

    def carried(self, hot_rows: DataFrame, timelines: Timelines) -> DataFrame:
        key = timelines.key
        order = ["_at", timelines.tie, *self.then_by]
        latest_first = Window.partitionBy(key, "_slice").orderBy(
            *map(F.desc_nulls_first, order)
        )
        tails = (
            hot_rows.withColumn("_from_end", F.row_number().over(latest_first))
            .filter(f"_from_end <= {self.depth}")
            .groupBy(key, "_slice")
            .agg(
                F.collect_list(F.struct(*dict.fromkeys([*order, *self.values]))).alias(
                    "_tail"
                )
            )
        )
        # A slice may contain a single row, so the preceding rows can span up to ``depth`` slices.
        preceding = (
            Window.partitionBy(key).orderBy("_slice").rowsBetween(-self.depth, -1)
        )
        carryover = tails.withColumn(
            "_tail", F.flatten(F.collect_list("_tail").over(preceding))
        )
        return carryover.select(key, "_slice", F.inline("_tail"))

    def columns(self, timelines: Timelines, is_carryover: Column) -> dict[str, Column]:
        order = map(F.asc_nulls_last, ["_at", timelines.tie, *self.then_by])
        window = Window.partitionBy(
            timelines.key, "_slice", F.coalesce(is_carryover, F.lit(True))
        ).orderBy(*order)
        return {
            previous(name, offset): F.lag(name, offset).over(window)
            for offset in range(1, self.depth + 1)
            for name in self.values
        }


@dataclass(frozen=True)
class RecentCounts:
    """Rolling row counts over time windows ending at each row. The window start is inclusive.

    Each count is the difference of two running totals, as a sliding frame would cost O(rows * frame size).

    Attributes:
        spans: maps each output column to its window duration.
        simultaneous: also count rows with the current row's timestamp, including the row itself.
        differing_in: count only rows with a different value in this column. Nulls never count as different.
        weight: SQL expression for the number of rows each row represents.
    """

    spans: Mapping[str, timedelta]
    simultaneous: bool = False
    differing_in: str | None = None
    weight: str = "1"

    @property
    def reach(self) -> timedelta:
        return max(self.spans.values())

    def carried(self, hot_rows: DataFrame, timelines: Timelines) -> DataFrame:
        labels = [self.differing_in] if self.differing_in else []
        sums = hot_rows.groupBy(timelines.key, "_at", "_slice", *labels).agg(
            F.expr(f"sum({self.weight}) AS _carried")
        )
        # If a timestamp is split across slices, its rows also count towards the earlier of those slices.
        with_first_slice = timelines.with_slice(
            sums, "_first_slice", -timedelta.resolution
        )
        return (
            timelines.with_slice(with_first_slice, "_last_slice", self.reach)
            .withColumn(
                "_slice",
                F.expr(
                    "explode(array_remove(sequence(_first_slice, _last_slice), _slice))"
                ),
            )
            .drop("_first_slice", "_last_slice")
        )

    def columns(self, timelines: Timelines, is_carryover: Column) -> dict[str, Column]:
        weight = F.when(is_carryover.isNull(), F.expr(self.weight)).when(
            is_carryover, F.col("_carried")
        )
        keys = [timelines.key, "_slice"]
        if not self.differing_in:
            return {
                name: self._recent(weight, keys, span)
                for name, span in self.spans.items()
            }
        has_label = F.col(self.differing_in).isNotNull()
        weight, label_keys = F.when(has_label, weight), [*keys, self.differing_in]
        return {
            name: F.when(
                has_label,
                self._recent(weight, keys, span)
                - self._recent(weight, label_keys, span),
            ).otherwise(0)
            for name, span in self.spans.items()
        }

    def _recent(
        self, weight: Column, partition_cols: Sequence[str], span: timedelta
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_at")
        total_at_end, total_before_start = (
            F.coalesce(
                F.sum(weight).over(
                    window.rangeBetween(Window.unboundedPreceding, offset)
                ),
                F.lit(0),
            )
            for offset in (0 if self.simultaneous else -1, -to_micros(span) - 1)
        )
        return total_at_end - total_before_start


@dataclass(frozen=True)
class RunningTotal:
    """Cumulative sum of the integer ``value`` column over the timeline, including the current row."""

    name: str
    value: str
    then_by: Sequence[str] = ()
    reach = None

    def carried(self, hot_rows: DataFrame, timelines: Timelines) -> DataFrame:
        totals = hot_rows.groupBy(timelines.key, "_slice").agg(
            F.sum(self.value).alias("_carried")
        )
        preceding = (
            Window.partitionBy(timelines.key)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return totals.withColumn("_carried", F.sum("_carried").over(preceding))

    def columns(self, timelines: Timelines, is_carryover: Column) -> dict[str, Column]:
        # The carry-over total has a null timestamp, so it sorts before the slice's own rows.
        order = [
            F.asc_nulls_first("_at"),
            *map(F.asc_nulls_last, [timelines.tie, *self.then_by]),
        ]
        window = (
            Window.partitionBy(timelines.key, "_slice")
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        value = F.when(is_carryover.isNull(), F.col(self.value)).when(
            is_carryover, F.col("_carried")
        )
        return {self.name: F.sum(value).over(window)}


UNSLICED_CARD_TIMELINES = Timelines("card_num", "transaction_date")


def plan_card_timelines(transactions: DataFrame, total: int | None = None) -> Timelines:
    """Estimate slice boundaries for the card timelines from a materialized transactions table."""
    return Timelines.fit(
        transactions,
        UNSLICED_CARD_TIMELINES.key,
        UNSLICED_CARD_TIMELINES.time,
        total=total,
    )
