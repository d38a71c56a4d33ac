"""Backtest alert volumes for the sequence rules under different thresholds, evaluating all variants in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import aggregate_to_rows, total
from tillguard.functions.amounts import amount_value
from tillguard.functions.times import elapsed_micros, to_micros
from tillguard.operators.history import with_city
from tillguard.operators.timelines import RecentCounts, Timelines, previous
from tillguard.rules.definitions import RuleSettings, chain_predecessors, ends_chain


def city_window_sweep(
    facts: DataFrame,
    terminal_history: DataFrame,
    timelines: Timelines,
    window_minutes: Sequence[int] = (10, 30, 60, 120, 360),
) -> DataFrame:
    """Count cross-city transaction pairs, flagged transactions and flagged cards for each window size."""
    facts_with_city = with_city(facts, terminal_history).filter("city IS NOT NULL")
    rolling_counts = RecentCounts(
        {f"earlier_{window}": timedelta(minutes=window) for window in window_minutes},
        differing_in="city",
    )
    card_counts_df = (
        timelines.annotate(facts_with_city, rolling_counts)
        .filter(f"earlier_{max(window_minutes)} > 0")
        .groupBy("card_num")
        .agg(
            *(
                F.expr(f"sum(earlier_{window}) AS pairs_{window}")
                for window in window_minutes
            ),
            *(
                F.expr(f"count_if(earlier_{window} > 0) AS flagged_{window}")
                for window in window_minutes
            ),
        )
    )
    row_exprs = (
        {
            "window_minutes": F.lit(window),
            "pairs": total(f"pairs_{window}"),
            "flagged": total(f"flagged_{window}"),
            "cards": F.expr(f"count_if(flagged_{window} > 0)"),
        }
        for window in window_minutes
    )
    return aggregate_to_rows(card_counts_df, row_exprs)


def probing_threshold_sweep(
    facts: DataFrame,
    timelines: Timelines,
    chain_lengths: Sequence[int] = (2, 3, 4, 5),
    window_minutes: Sequence[int] = (5, 10, 20, 60),
) -> DataFrame:
    """Count the transactions and cards flagged by the probing rule for each chain length and window size."""
    max_settings = RuleSettings(
        chain_length=max(chain_lengths),
        probing_window=timedelta(minutes=max(window_minutes)),
    )
    duration_exprs = {
        f"duration_{length}": F.when(
            ends_chain(replace(max_settings, chain_length=length)),
            elapsed_micros(
                previous("transaction_date", length - 1), "transaction_date"
            ),
        )
        for length in chain_lengths
    }
    variants = {
        f"flagged_{length}_{window}": (length, window)
        for length, window in product(chain_lengths, window_minutes)
    }
    count_exprs = (
        F.expr(
            f"count_if(duration_{length} <= {to_micros(timedelta(minutes=window))}) AS {name}"
        )
        for name, (length, window) in variants.items()
    )
    lagged_df = timelines.annotate(
        facts.withColumn("amount_value", amount_value()),
        chain_predecessors(max_settings),
    )
    # Filtering on the shortest length is safe: a row that ends a longer chain also ends a shorter one.
    chain_ends_df = lagged_df.withColumns(duration_exprs).filter(
        f"duration_{min(chain_lengths)} IS NOT NULL"
    )
    row_exprs = (
        {
            "chain_length": F.lit(length),
            "window_minutes": F.lit(window),
            "flagged": total(name),
            "cards": F.expr(f"count_if({name} > 0)"),
        }
        for name, (length, window) in variants.items()
    )
    return aggregate_to_rows(
        chain_ends_df.groupBy("card_num").agg(*count_exprs), row_exprs
    )
