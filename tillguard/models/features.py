"""Features that compare each transaction with its card's baseline behaviour. Analyst verdicts are not used."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillguard.analytics.measures import is_decline
from tillguard.functions.amounts import amount_value
from tillguard.functions.times import elapsed
from tillguard.models.habits import (
    BASELINE_FEATURES,
    PREVIOUS_OPERATION,
    MEASURES,
    TOTAL_COLUMN_TYPES,
    aggregate_slices,
)
from tillguard.operators.key_sets import KeySet, should_prefilter
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import Timelines, previous
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.scratch import materialize_with_metrics

# Weight, in operations, of the bank-wide prior used to smooth each card's baseline.
PRIOR_OPERATIONS = 3


def with_behaviour_features(
    facts_df: DataFrame,
    timelines: Timelines,
    keep: Sequence[str] = (),
    settings: RuleSettings = DEFAULT_SETTINGS,
    wanted: Column | None = None,
    cards: DataFrame | None = None,
) -> DataFrame:
    """Return each transaction's id, card, type and ``keep`` columns, plus these features (null when unknown).

    * ``log_amount``, ``is_even_amount``: the log amount, and whether the amount is a multiple of 100.
    * ``hour``, ``log_gap``, ``recent_operations``: hour of day, log time since the card's last use, and its uses in the past hour.
    * ``declined``, ``after_decline``: whether this operation and the previous one, respectively, were declined.
    * ``amount_excess``, ``haste``: how much larger the amount and shorter the gap are than the card's baseline, on a log scale.
    * ``card_operations``: the card's total operation count.

    ``wanted`` filters the output by a condition on the kept columns; excluded rows still count towards the baselines.
    ``cards``, if given, must be distinct. Transactions on other cards are ignored entirely.
    """
    wanted = F.lit(True) if wanted is None else wanted
    amount = amount_value()
    base_columns = ("transaction_id", "card_num", "oper_type", *keep)
    log_amount = F.log1p(F.abs(amount)).alias("log_amount")
    feature_columns = (
        *base_columns,
        "recent_operations",
        log_amount,
        (amount % 100 == 0).alias("is_even_amount"),
        F.hour("transaction_date").alias("hour"),
        F.log1p(
            elapsed(
                previous("transaction_date"), "transaction_date", timedelta(seconds=1)
            )
        ).alias("log_gap"),
        is_decline(settings).alias("declined"),
        is_decline(settings, previous("oper_result")).alias("after_decline"),
    )
    if should_prefilter(timelines.total):
        input_columns = {
            name: F.col(name) for name in (*base_columns, *PREVIOUS_OPERATION.values)
        }
        input_columns.setdefault(
            "amount", F.when(wanted, F.col("amount")).alias("amount")
        )
        aggregated_df = aggregate_slices(
            facts_df.select(
                *input_columns.values(), log_amount, wanted.alias("_is_wanted")
            ),
            timelines,
        )
        df = aggregated_df.select(*feature_columns, *TOTAL_COLUMN_TYPES, "_opens_slice")
    else:
        annotated_df = timelines.annotate(
            facts_df, *MEASURES, keep_unplaced=True, keep_slice=True
        )
        df = _with_slice_totals(annotated_df.select("_slice", *feature_columns), wanted)
    if cards is not None:
        flagged_df = lookup_join(
            df,
            cards.select("card_num", F.lit(True).alias("_is_given")),
            "card_num",
            "left",
        )
        df = flagged_df.filter("_is_given OR card_num IS NULL").drop("_is_given")
    features_df, global_means = _with_card_totals(df, wanted)
    baselines = {
        f"usual_{name}": _smoothed_mean(name, global_means[name] or 0.0)
        for name in BASELINE_FEATURES
    }
    deviations = {
        "amount_excess": F.expr("log_amount - usual_log_amount"),
        "haste": F.expr("usual_log_gap - log_gap"),
    }
    temp_columns = (
        f"_{stat}_{name}" for name in BASELINE_FEATURES for stat in ("sum", "count")
    )
    return (
        features_df.withColumns(baselines).withColumns(deviations).drop(*temp_columns)
    )


def _with_slice_totals(features_df: DataFrame, wanted: Column) -> DataFrame:
    """Add totals per card and slice, keeping the ``wanted`` rows and one row per slice flagged ``_opens_slice``."""
    totals = {"card_operations": F.count("*")}
    for name in BASELINE_FEATURES:
        totals |= {f"_sum_{name}": F.sum(name), f"_count_{name}": F.count(name)}
    slice_window = Window.partitionBy("card_num", "_slice")
    slice_totals = {name: value.over(slice_window) for name, value in totals.items()}
    return (
        features_df.withColumn("_row", F.monotonically_increasing_id())
        .withColumns(
            slice_totals
            | {"_opens_slice": F.col("_row") == F.min("_row").over(slice_window)}
        )
        .filter(wanted | F.col("_opens_slice"))
        .drop("_row", "_slice")
    )


def _with_card_totals(
    df: DataFrame, wanted: Column
) -> tuple[DataFrame, dict[str, float | None]]:
    """Return the ``wanted`` rows with slice totals rolled up to card totals, along with the bank-wide means.

    The input is materialized. Nearly all cards have a single slice, and only multi-slice cards need a join.
    """
    mean_exprs = {
        name: F.expr(
            f"try_divide(sum(if(_opens_slice, _sum_{name}, 0)), sum(if(_opens_slice, _count_{name}, 0)))"
        )
        for name in BASELINE_FEATURES
    }
    df, global_means = materialize_with_metrics(df, "behaviour", **mean_exprs)
    total_exprs = (F.sum(name).alias(f"_whole_{name}") for name in TOTAL_COLUMN_TYPES)
    card_totals_df = (
        df.filter("_opens_slice")
        .groupBy("card_num")
        .agg(F.count("*").alias("_slices"), *total_exprs)
    )
    joined_df = KeySet(card_totals_df.filter("_slices > 1"), ["card_num"]).beside(
        df.filter(wanted)
    )
    merged_totals = {
        name: F.expr(f"nvl2(card_num, coalesce(_whole_{name}, {name}), NULL)")
        for name in TOTAL_COLUMN_TYPES
    }
    return (
        joined_df.withColumns(merged_totals).select(*df.columns).drop("_opens_slice"),
        global_means,
    )


def _smoothed_mean(feature: str, global_mean: float) -> Column:
    """Return a card's feature mean shrunk towards the bank-wide mean, more strongly for cards with few operations."""
    return (F.col(f"_sum_{feature}") + PRIOR_OPERATIONS * global_mean) / (
        F.col(f"_count_{feature}") + PRIOR_OPERATIONS
    )
