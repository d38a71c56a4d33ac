"""Skew-tolerant joins, deduplication and row numbering."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.scratch import materialize

REPEAT_CHUNK = 10_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows``, which may contain a hot key, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is below the session's broadcast threshold. Otherwise AQE splits the
    hot key across tasks, but only if no step before or after the join reuses its partitioning, as a
    groupBy on the same key would. Adding the key's hash to the join keys prevents that reuse.

    Args:
        on: the join key columns, with the same names on both sides. The result keeps those from ``rows``.
        where: an extra join condition.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_their_{name}" for name in left_keys]
    equalities = [
        f"{left} {'<=>' if nulls_match else '='} {right}"
        for left, right in zip(left_keys, right_keys)
    ]
    cond = F.expr(
        " AND ".join(
            [
                f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})",
                *equalities,
            ]
        )
    )
    renamed = table.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return rows.join(renamed, cond if where is None else cond & where, how).drop(
        *right_keys
    )


def null_safe_anti_join(
    rows: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in ``existing`` on the given columns, using null-safe equality."""
    return lookup_join(
        rows, existing.select(*columns), columns, "left_anti", nulls_match=True
    )


def find_duplicate_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate non-null key. If there are few duplicates, only the keys are shuffled."""
    return lookup_join(
        rows, rows.groupBy(*keys).count().filter("count > 1"), keys, "left_semi"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns ascending with nulls last.

    Spark also applies the top-1 limit map-side, so each input task shuffles only one row per key.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order))
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def with_ids(rows: DataFrame, after: int) -> DataFrame:
    """Add an ``id`` that is unique and greater than ``after``. Ids have gaps, so no shuffle is needed."""
    return rows.withColumn("id", F.monotonically_increasing_id() + (after + 1))


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number in the given order. Partitions are numbered locally; only their sizes go to one task."""
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    ordered = materialize(rows.orderBy(*order).withColumns(position_cols), "ordered")
    partition_stats = ordered.groupBy("_range").agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - F.expr("size + first - 1")
    with_offsets = lookup_join(
        ordered, partition_stats.select("_range", offset.alias("_shift")), "_range"
    )
    return with_offsets.select(*rows.columns, F.expr("_place + _shift").alias(name))


def repeat_rows(rows: DataFrame, times: str, most: float = math.inf) -> DataFrame:
    """Repeat each row of a materialized DataFrame by the positive count in its ``times`` column.

    Only rows with very high counts are shuffled, split into chunks to spread each across tasks. ``most`` is an
    upper bound on the count; if it is low enough, the check for such rows is skipped.
    """
    if most > REPEAT_CHUNK:
        is_large = F.col(times) > REPEAT_CHUNK
        chunks = rows.filter(is_large).withColumn(
            times, F.explode(F.sequence(times, F.lit(1), F.lit(-REPEAT_CHUNK)))
        )
        repartitioned = chunks.repartition(
            rows.sparkSession.sparkContext.defaultParallelism
        )
        rows = rows.filter(~is_large).union(
            repartitioned.withColumn(times, F.least(times, F.lit(REPEAT_CHUNK)))
        )
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).drop(
        times, "_copy"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
