"""Approximate analytics using compact, mergeable sketches, where an exact result would need a full sort or shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import operations
from tillguard.functions.amounts import amount_value
from tillguard.functions.times import to_business_day
from tillguard.schemas import TableSpec

# 2^14 HyperLogLog registers give a standard error of 0.8%. Low-cardinality sketches are much smaller.
CARD_SKETCH_BITS = 14
# A KLL sketch of this size has a normalized rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
# With two passports per 64-bit word and seven bits each, the false positive rate is about 1 in 4,000.
PASSPORTS_PER_WORD = 2
BITS_PER_PASSPORT = 7
# Partial sketches are merged in this many groups first, so that no single task has to read them all.
MERGE_GROUPS = 256

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
TRAFFIC_KEYS = {"card": "card_num", "terminal": "terminal"}

CARD_SKETCHES = TableSpec(
    "agg_terminal_day_cards",
    {"terminal": "string", "event_day": "date", "cards": "binary"},
)
BLACKLIST_FILTER = TableSpec(
    "agg_blacklist_filter", {"word": "bigint", "bits": "bigint", "words": "bigint"}
)


def build_daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the cards per terminal and day. Sketches of later deliveries can be appended."""
    valid_df = transactions.dropna(subset=["card_num", "terminal", "transaction_date"])
    card_sketch = F.hll_sketch_agg(F.xxhash64("card_num"), CARD_SKETCH_BITS).alias(
        "cards"
    )
    return valid_df.groupBy("terminal", to_business_day().alias("event_day")).agg(
        card_sketch
    )


def active_cards(sketches: DataFrame, period: str = "week") -> DataFrame:
    """Estimate distinct cards per terminal and week, month or year. Rows with a null terminal are bank-wide totals."""
    period_start = F.trunc("event_day", period).alias(f"{period}_start")
    exploded_df = sketches.select(
        period_start, F.expr("explode(array(terminal, NULL)) AS terminal"), "cards"
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("active_cards")
    return exploded_df.groupBy(f"{period}_start", "terminal").agg(estimate)


def estimate_amount_quantiles(
    facts: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate amount quantiles per operation type and result. Each is an observed amount, never interpolated."""
    amounts_df = facts.withColumn(
        "cents", (amount_value() * 100).cast("bigint")
    ).filter("cents IS NOT NULL")
    sketches_df = (
        amounts_df.groupBy("oper_type", "oper_result", _merge_group())
        .agg(
            operations(),
            F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("oper_type", "oper_result")
        .agg(
            F.sum("operations").alias("operations"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_cols = {
        name: F.expr(
            f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}d) * 0.01 AS decimal(18,2))"
        )
        for name, rank in quantiles.items()
    }
    return sketches_df.withColumns(quantile_cols).drop("sketch")


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the cards and terminals in at least ``min_share`` of the rows. None below half that share is returned.

    A single scan builds frequent-items sketches with an error below ``min_share`` / 5; input rows are not shuffled.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(20 / min_share)
    keys_df = transactions.select(
        *(F.col(column).alias(key_type) for key_type, column in TRAFFIC_KEYS.items())
    )
    return (
        keys_df.unpivot([], None, "key_type", "key_value")
        .filter("key_value IS NOT NULL")
        .groupBy("key_type", _merge_group())
        .agg(
            F.count("*").alias("all_rows"),
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("key_type")
        .agg(
            F.sum("all_rows").alias("all_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "key_type", "all_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(F.col("count") >= 0.75 * min_share * F.col("all_rows"))
        .selectExpr("key_type", "item AS key_value", "count AS estimated_rows")
    )


def build_blacklist_bloom_filter(blacklist: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the blacklist as a table of 64-bit words, without storing passport numbers."""
    passports_df = blacklist.filter("passport IS NOT NULL")
    num_words = (
        passports_df.agg(F.approx_count_distinct("passport")).first()[0]
        // PASSPORTS_PER_WORD
        + 1
    )
    words_df = passports_df.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        F.bit_or(_bits()).alias("bits")
    )
    return words_df.withColumn("words", F.lit(num_words))


def apply_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the rows whose ``passport`` may be blacklisted. There are no false negatives."""
    num_words = bloom_filter.agg(F.max("words")).first()[0] or 1
    all_bits_set = F.col("bits").bitwiseAND(_bits()) == _bits()
    return df.filter("passport IS NOT NULL").join(
        bloom_filter,
        (F.col("word") == _bloom_word_index(num_words)) & all_bits_set,
        "left_semi",
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _bloom_word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("passport"), F.lit(num_words))


def _bits() -> Column:
    bit_positions = (
        f"int(pmod(xxhash64(passport, {salt}), 64))"
        for salt in range(BITS_PER_PASSPORT)
    )
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
