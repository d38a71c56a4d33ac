"""Key lookups against tables that can be scanned but are too large to shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.operators.keys import lookup_join, union_all
from tillguard.scratch import materialize, materialize_with_metrics

LISTED_KEYS = 500
BYTES_PER_KEY = 32
# Each Bloom filter block is eight 64-bit words, and a key sets one bit per word. At 20 keys per block, the false
# positive rate is about 1 in 10,000. At most BLOCKS_PER_PASS blocks (about 170 MB) are broadcast at a time.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 20
BLOCKS_PER_PASS = 1 << 21
# For very large key sets: a quarter of the filter size, with a false positive rate of about 1 in 13.
COARSE_KEYS_PER_BLOCK = 80
# Up to this row count, a full shuffle is faster than the extra jobs needed to prefilter.
FEW_ROWS = 1_000_000
# Approximate number of keys counted per task, and how many of those end up in the sample.
COUNTED_KEYS = 500_000
SAMPLED_KEYS = 40


def should_prefilter(rows: int) -> bool:
    """Return whether a table is large enough to be worth filtering before a shuffle."""
    return rows > FEW_ROWS


def task_count(rows: DataFrame, total: int, rows_per_task: int) -> int:
    """Return ``total / rows_per_task`` rounded up to a multiple of the cluster's core count."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(total / rows_per_task / cores)


class KeySet:
    """A materialized table with one row per key, used to filter other tables.

    The min/max range of the first key column is pushed down to the scan, or an IN list if there are few keys. Key
    sets too large to broadcast are put in a Bloom filter, so that only probable matches are shuffled.

    Attributes:
        keys: the materialized table, excluding rows with a null in any key column.
        size: the number of keys.
        measured: the requested aggregate metrics, collected while materializing the keys.
    """

    def __init__(
        self,
        keys: DataFrame,
        on: Sequence[str],
        keys_per_block: int = KEYS_PER_BLOCK,
        **metrics: Column,
    ):
        self._on = list(on)
        first_col = F.col(on[0])
        stats = {
            "_size": F.count("*"),
            "_least": F.min(first_col),
            "_greatest": F.max(first_col),
        }
        self.keys, self.measured = materialize_with_metrics(
            keys.dropna(subset=self._on), "keys", **stats, **metrics
        )
        self.size = self.measured["_size"]
        self._pushed = first_col.between(
            self.measured["_least"], self.measured["_greatest"]
        )
        self._blocks = self.size // keys_per_block + 1
        self._bloom_filter = None
        if self.size <= LISTED_KEYS:
            self._pushed = first_col.isin(
                [key for (key,) in self.keys.select(first_col).collect()]
                if self.size
                else []
            )
        elif (
            self.size * BYTES_PER_KEY
            > keys.sparkSession._jconf.autoBroadcastJoinThreshold()
        ):
            words = (
                F.bit_or(self._bit(word)).alias(f"_word_{word}")
                for word in range(WORDS_PER_BLOCK)
            )
            self._bloom_filter = materialize(
                self.keys.groupBy(self._block().alias("_block")).agg(*words), "bloom"
            )

    def matches(self, rows: DataFrame, where: Column | None = None) -> DataFrame:
        """Semi-join ``rows`` to the keys. ``where`` is an extra join condition that may reference either side."""
        return lookup_join(
            self.candidates(rows), self.keys, self._on, "left_semi", where
        )

    def likely_matches(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows, plus all rows of false positive keys if an exact match would need a shuffle."""
        return (
            self.matches(rows) if self._bloom_filter is None else self.candidates(rows)
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` for the exact join without a shuffle, keeping all matches and some false positives."""
        rows = rows.filter(self._pushed)
        if self._bloom_filter is None:
            return rows
        filtered = [
            rows.join(part, self._passes(), "left_semi")
            for part in self._filter_parts()
        ]
        return (
            filtered[0]
            if len(filtered) == 1
            else union_all(materialize(df, "candidates") for df in filtered)
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a flag that is true for all rows of matching keys and of a few false positive keys, without a shuffle."""
        if self._bloom_filter is None:
            keys = F.broadcast(self.keys.select(*self._on, F.lit(True).alias(name)))
            return lookup_join(rows, keys, self._on, "left").withColumn(
                name, F.col(name).isNotNull()
            )
        flagged = rows.withColumn(name, F.lit(False))
        for index, part in enumerate(self._filter_parts()):
            joined = (materialize(flagged, "marked") if index else flagged).join(
                part, self._passes(), "left"
            )
            flagged = joined.selectExpr(
                *rows.columns, f"{name} OR _block IS NOT NULL AS {name}"
            )
        return flagged

    def beside(self, rows: DataFrame) -> DataFrame:
        """Left-join the key table's other columns onto ``rows``, which may be scanned twice."""
        if self._bloom_filter is None:
            return lookup_join(rows, F.broadcast(self.keys), self._on, "left")
        flagged = self.mark(rows, "_is_likely")
        joined = lookup_join(flagged.filter("_is_likely"), self.keys, self._on, "left")
        return joined.unionByName(
            flagged.filter("NOT _is_likely"), allowMissingColumns=True
        ).drop("_is_likely")

    def _filter_parts(self) -> list[DataFrame]:
        starts = range(0, self._blocks, BLOCKS_PER_PASS)
        predicates = (
            F.col("_block").between(start, start + BLOCKS_PER_PASS - 1)
            for start in starts
        )
        return [
            F.broadcast(self._bloom_filter.filter(predicate))
            for predicate in predicates
        ]

    def _passes(self) -> Column:
        might_contain = F.col("_block") == self._block()
        for word in range(WORDS_PER_BLOCK):
            might_contain &= F.col(f"_word_{word}").bitwiseAND(self._bit(word)) != 0
        return might_contain

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(*self._on), F.lit(self._blocks))

    def _bit(self, word: int) -> Column:
        return F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(0, {', '.join(self._on)}), {6 * word}) & 63))"
        )


def find_duplicate_keys(rows: DataFrame, on: Sequence[str], total: int) -> DataFrame:
    """Return the non-null keys that occur more than once. ``total`` is the approximate row count.

    In a plain groupBy, map-side aggregation holds every key a task reads, which saves nothing when duplicates are
    rare. Large tables are therefore repartitioned first. Only hot keys, found by sampling, are aggregated map-side.
    """
    keys = rows.select(*on).dropna()
    key_hash = F.xxhash64(*on)
    parts = [keys]
    if should_prefilter(total):
        sample_counts = (
            keys.sample(SAMPLED_KEYS / COUNTED_KEYS, seed=0).groupBy(key_hash).count()
        )
        hot_hashes = [
            value
            for value, _ in sample_counts.filter(
                f"4 * count >= {SAMPLED_KEYS}"
            ).collect()
        ]
        is_hot = key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
        parts = [
            keys.filter(~is_hot).repartition(
                task_count(keys, total, COUNTED_KEYS), *on
            ),
            keys.filter(is_hot),
        ]
    return union_all(
        part.groupBy(*on).count().filter("count > 1").drop("count") for part in parts
    )
