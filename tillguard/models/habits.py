"""Aggregate long card histories with a single sort; window functions would sort and buffer each fact repeatedly."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillguard.functions.times import to_micros
from tillguard.operators.timelines import (
    Predecessors,
    RecentCounts,
    Timelines,
    previous,
)

PREVIOUS_OPERATION = Predecessors(("transaction_date", "oper_result"))
RECENT_OPERATION_COUNTS = RecentCounts({"recent_operations": timedelta(hours=1)})
MEASURES = (PREVIOUS_OPERATION, RECENT_OPERATION_COUNTS)
BASELINE_FEATURES = ("log_amount", "log_gap")
TOTAL_COLUMN_TYPES = {"card_operations": "bigint"} | {
    f"_{stat}_{name}": dtype
    for name in BASELINE_FEATURES
    for stat, dtype in (("sum", "double"), ("count", "bigint"))
}
_OWN = -1


def aggregate_slices(facts: DataFrame, timelines: Timelines) -> DataFrame:
    """Compute the ``MEASURES`` and the per-slice totals listed in ``TOTAL_COLUMN_TYPES``.

    Returns the facts flagged ``_is_wanted``, plus the first fact of each slice, flagged ``_opens_slice``.
    ``facts`` must have a ``log_amount`` column. Each task holds its partition in memory, so ``timelines``
    must have been fitted to these facts.
    """
    slices = timelines.slices(facts, *MEASURES, keep_unplaced=True).drop("_is_own")
    new_column_types = {
        previous(name): dict(facts.dtypes)[name] for name in PREVIOUS_OPERATION.values
    }
    new_column_types |= {
        "recent_operations": "bigint",
        **TOTAL_COLUMN_TYPES,
        "_opens_slice": "boolean",
    }
    return slices.mapInArrow(
        _aggregate_batches,
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in [*slices.dtypes, *new_column_types.items()]
        ),
    )


def _aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    table = pa.Table.from_batches(buffered_batches)
    card_codes = (
        table["card_num"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    slice_keys = (card_codes.astype(np.int64) << 32) + table["_slice"].to_numpy()
    sort_keys = pa.table(
        {"slice": slice_keys, "at": table["_at"], "tie": table["transaction_id"]}
    ).combine_chunks()
    order = (
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        .to_numpy()
        .astype(np.int64)
    )

    def sorted_column(name: str, fill_value: float = 0) -> np.ndarray:
        return table[name].fill_null(fill_value).to_numpy()[order]

    slice_keys = slice_keys[order]
    times = sorted_column("_at")
    roles = sorted_column("_stands_in_for", _OWN)
    has_slice = sorted_column("_slice") >= 0
    own_idx = np.flatnonzero(roles == _OWN)
    if not own_idx.size:
        return
    sequence_idx = np.flatnonzero(
        has_slice & (roles != MEASURES.index(RECENT_OPERATION_COUNTS))
    )
    prev_idx = np.full(len(order), -1)
    prev_idx[sequence_idx[1:]] = np.where(
        np.diff(slice_keys[sequence_idx]) == 0, sequence_idx[:-1], -1
    )

    is_slice_start = np.r_[True, np.diff(slice_keys[own_idx]) != 0]
    is_output = is_slice_start | sorted_column("_is_wanted", False)[own_idx]
    output_idx = own_idx[is_output]
    slice_starts = np.flatnonzero(is_slice_start)
    output_slices = np.cumsum(is_slice_start)[is_output] - 1

    prev_table_idx = pa.array(
        order[prev_idx[output_idx]], mask=prev_idx[output_idx] < 0
    )
    new_columns = {
        previous(name): table[name].take(prev_table_idx)
        for name in PREVIOUS_OPERATION.values
    }
    cumulative_counts = np.r_[
        0, np.cumsum(np.where(roles == _OWN, 1, sorted_column("_carried")))
    ]
    first_idx = np.searchsorted(slice_keys, slice_keys[output_idx])
    window_start, window_end = (
        _search_lower_bounds(times, first_idx, output_idx, times[output_idx] - lookback)
        for lookback in (to_micros(RECENT_OPERATION_COUNTS.reach), 0)
    )
    new_columns["recent_operations"] = pa.array(
        cumulative_counts[window_end] - cumulative_counts[window_start],
        mask=~has_slice[output_idx],
    )

    new_columns["card_operations"] = np.diff(np.r_[slice_starts, len(own_idx)])[
        output_slices
    ]
    gap_seconds = np.where(prev_idx >= 0, times - times[prev_idx], np.nan) / to_micros(
        timedelta(seconds=1)
    )
    for name, values in zip(
        BASELINE_FEATURES,
        (sorted_column("log_amount", np.nan)[own_idx], np.log1p(gap_seconds[own_idx])),
    ):
        is_valid = ~np.isnan(values)
        sums = np.add.reduceat(np.where(is_valid, values, 0), slice_starts)[
            output_slices
        ]
        counts = np.add.reduceat(is_valid.astype(np.int64), slice_starts)[output_slices]
        new_columns |= {
            f"_sum_{name}": pa.array(sums, mask=counts == 0),
            f"_count_{name}": counts,
        }
    input_columns = dict(zip(table.column_names, table.take(order[output_idx]).columns))
    yield from pa.table(
        input_columns | new_columns | {"_opens_slice": is_slice_start[is_output]}
    ).to_batches()


def _search_lower_bounds(
    times: np.ndarray, low: np.ndarray, high: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Binary search each sorted range ``times[low:high]`` for the first index whose time is at or after its target."""
    while (low < high).any():
        middle = (low + high) // 2
        is_before_target = times[middle] < targets
        low = np.where(is_before_target, middle + 1, low)
        high = np.where(is_before_target, high, middle)
    return low
