"""Card activity over time: previous transactions, bursts, sessions and decline streaks."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import (
    count_declines,
    is_decline,
    operations,
    sum_successful_amounts,
)
from tillguard.functions.amounts import amount_value, sum_amounts
from tillguard.functions.times import (
    to_business_day,
    elapsed,
    to_interval,
    period_start,
    is_within_duration,
)
from tillguard.operators.history import with_city
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import (
    Predecessors,
    RecentCounts,
    RunningTotal,
    Timelines,
    previous,
)
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings

# A burst is more than BURST_LIMIT transactions on one card within BURST_WINDOW.
BURST_LIMIT = 3
BURST_WINDOW = timedelta(minutes=20)
BURST_STEP = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=20)


def with_previous_operation(facts: DataFrame, timelines: Timelines) -> DataFrame:
    """Add ``amount_value`` and the amount, result and timestamp of the card's previous transaction.

    Rows with a null card number or timestamp are dropped.
    """
    lag_aliases = {
        "amount_value": "prev_amount",
        "oper_result": "prev_result",
        "transaction_date": "prev_date",
    }
    return (
        timelines.annotate(
            facts.withColumn("amount_value", amount_value()),
            Predecessors(tuple(lag_aliases)),
        )
        .withColumnsRenamed(
            {previous(column): alias for column, alias in lag_aliases.items()}
        )
        .withColumn(
            "gap_minutes",
            elapsed("prev_date", "transaction_date", timedelta(minutes=1)),
        )
    )


def detect_bursts(
    facts: DataFrame,
    timelines: Timelines,
    window: timedelta = BURST_WINDOW,
    threshold: int = BURST_LIMIT,
) -> DataFrame:
    """Return transactions whose per-card rolling ``operation_count`` over ``window`` exceeds ``threshold``."""
    counts_df = timelines.annotate(
        facts, RecentCounts({"operation_count": window}, simultaneous=True)
    )
    return counts_df.filter(F.col("operation_count") > threshold)


def find_busy_periods(
    facts: DataFrame,
    window: timedelta = BURST_WINDOW,
    slide: timedelta = BURST_STEP,
    threshold: int = BURST_LIMIT,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the sliding windows in which a card has more than ``threshold`` transactions.

    ``window`` must be a multiple of ``slide``. Transactions are pre-aggregated per slide interval, so only
    the counts are replicated across overlapping windows.
    """
    slide_counts_df = (
        facts.filter("card_num IS NOT NULL AND transaction_date IS NOT NULL")
        .groupBy(
            "card_num", period_start("transaction_date", slide).alias("step_start")
        )
        .agg(operations(), count_declines(settings))
    )
    return (
        slide_counts_df.withColumn(
            "steps_back", F.explode(F.lit(list(range(window // slide))))
        )
        .groupBy(
            "card_num",
            (F.col("step_start") - to_interval(slide) * F.col("steps_back")).alias(
                "window_start"
            ),
        )
        .agg(
            F.sum("operations").alias("operations"), F.sum("declines").alias("declines")
        )
        .filter(F.col("operations") > threshold)
    )


def sessionize(
    facts: DataFrame,
    timelines: Timelines,
    gap: timedelta = SESSION_GAP,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return per-card sessions of two or more transactions, split on inactivity longer than ``gap``."""
    return timelines.apart(
        facts, partial(_aggregate_sessions, gap=gap, settings=settings)
    )


def _aggregate_sessions(
    facts: DataFrame, timelines: Timelines, gap: timedelta, settings: RuleSettings
) -> DataFrame:
    lagged_df = timelines.annotate(facts, Predecessors(["transaction_date"], reach=gap))
    new_session_flag = F.when(
        is_within_duration(previous("transaction_date"), "transaction_date", gap), 0
    ).otherwise(1)
    return (
        timelines.annotate(
            lagged_df.withColumn("opens", new_session_flag),
            RunningTotal("session", "opens"),
        )
        .withColumn("amount_value", amount_value())
        .groupBy("card_num", "session")
        .agg(
            F.min("transaction_date").alias("session_start"),
            F.max("transaction_date").alias("session_end"),
            operations(),
            count_declines(settings),
            F.count_distinct("terminal").alias("terminals"),
            sum_successful_amounts(settings),
        )
        .filter("operations > 1")
        .drop("session")
    )


def find_decline_streaks(
    facts: DataFrame,
    timelines: Timelines,
    min_declines: int = 3,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return per-card streaks of consecutive declines, with the transaction that ended each streak, if any."""
    is_declined = is_decline(settings)
    follows_decline = is_decline(settings, previous("oper_result"))
    lagged_df = timelines.annotate(facts, Predecessors(("oper_result",))).filter(
        is_declined | follows_decline
    )
    start_flags_df = lagged_df.withColumn("opens", (~follows_decline).cast("int"))
    return (
        timelines.annotate(start_flags_df, RunningTotal("run", "opens"))
        .groupBy("card_num", "run")
        .agg(
            F.max(F.when(~follows_decline, F.col("transaction_id"))).alias("first_id"),
            F.min("transaction_date").alias("run_start"),
            F.max(F.when(is_declined, F.col("transaction_date"))).alias("run_end"),
            count_declines(settings),
            F.max(F.when(~is_declined, F.col("transaction_id"))).alias("next_id"),
            F.max(F.when(~is_declined, F.col("oper_result"))).alias("next_result"),
        )
        .filter(F.col("declines") >= min_declines)
        .select(
            "first_id",
            "card_num",
            "run_start",
            "run_end",
            "declines",
            "next_id",
            "next_result",
        )
    )


def find_cross_city_pairs(facts_with_city: DataFrame, window: timedelta) -> DataFrame:
    """Return all pairs of transactions on the same card in different cities within ``window``.

    To avoid a join explosion on hot cards, same-city transaction pairs are never generated. Transactions are
    first joined to aggregates per card, time bucket and city. Only other-city groups guaranteed to contain a
    match are then joined back to their transactions. ``facts_with_city`` is scanned three times.
    """
    bucketed_df = facts_with_city.filter(
        "card_num IS NOT NULL AND city IS NOT NULL"
    ).withColumn("period", period_start("transaction_date", window))
    earlier_df, later_df = (
        bucketed_df.select(
            "card_num", "period", "transaction_id", "city", "transaction_date"
        ).toDF("card_num", "period", f"{side}_id", f"{side}_city", f"{side}_dt")
        for side in ("earlier", "later")
    )
    city_time_ranges_df = (
        earlier_df.groupBy(
            "card_num", F.col("period").alias("visit_period"), "earlier_city"
        )
        .agg(
            F.min("earlier_dt").alias("arrived"), F.max("earlier_dt").alias("departed")
        )
        .withColumn(
            "period",
            F.explode(
                F.array("visit_period", F.col("visit_period") + to_interval(window))
            ),
        )
    )
    candidates_df = (
        lookup_join(later_df, city_time_ranges_df, ["card_num", "period"])
        .filter(
            F.expr("later_city != earlier_city AND arrived < later_dt")
            & is_within_duration("departed", "later_dt", window)
        )
        .withColumn("period", F.col("visit_period"))
    )
    return (
        lookup_join(earlier_df, candidates_df, ["card_num", "period", "earlier_city"])
        .filter(
            F.expr("earlier_dt < later_dt")
            & is_within_duration("earlier_dt", "later_dt", window)
        )
        .withColumn(
            "gap_seconds", elapsed("earlier_dt", "later_dt", timedelta(seconds=1))
        )
        .select(
            "earlier_id",
            "later_id",
            "card_num",
            "earlier_city",
            "later_city",
            "later_dt",
            "gap_seconds",
        )
    )


def turnover_rollup(
    facts: DataFrame,
    terminal_history: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Roll up transaction counts, declines and turnover by day, city and operation type.

    ``rollup_level`` is the number of dimensions aggregated away.
    """
    dimensions = ("event_day", "city", "oper_type")
    # Pre-aggregate to the finest grain, because a rollup replicates its input once per grouping set.
    preaggregated_df = (
        with_city(facts.filter("transaction_date IS NOT NULL"), terminal_history)
        .withColumns({"event_day": to_business_day(), "amount_value": amount_value()})
        .groupBy(*dimensions)
        .agg(operations(), count_declines(settings), sum_successful_amounts(settings))
    )
    rollup_df = preaggregated_df.rollup(*dimensions).agg(
        F.bit_count(F.grouping_id()).alias("rollup_level"),
        F.sum("operations").alias("operations"),
        F.sum("declines").alias("declines"),
        sum_amounts("success_amount").alias("success_amount"),
    )
    return rollup_df.select(
        "rollup_level", *dimensions, "operations", "declines", "success_amount"
    )
