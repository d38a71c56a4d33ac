"""Forecast daily volume per city as a baseline for detecting incomplete data deliveries."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import operations
from tillguard.functions.times import to_business_day
from tillguard.scratch import materialize

DAYS_PER_WEEK = 7
# Half-life of the recency weights for a city's level. Older days count less because terminals open, close and move.
HALF_LIFE_DAYS = 10
# Weight, in operations per weekday, of the bank-wide prior used to smooth a city's weekly seasonality.
PRIOR_OPERATIONS = 400
# Cap on the daily rate of growth or decline in bank-wide volume.
MAX_DAILY_GROWTH = 0.02


def count_daily_terminal_operations(
    facts_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count ``operations`` per terminal and day, so cities can be joined to the aggregates instead of every fact."""
    history_df = facts_df.filter(to_business_day().between(first_day, last_day))
    return history_df.groupBy(
        "terminal", to_business_day().alias("transaction_date")
    ).agg(operations())


def forecast_city_operations(
    df: DataFrame, first_day: date, last_day: date, horizon: int = DAYS_PER_WEEK
) -> DataFrame:
    """Fit on the given date range and forecast each city's ``expected_operations`` for the next ``horizon`` days.

    Trend and weekly seasonality are estimated bank-wide, then scaled by each city's recent share and its smoothed
    weekday factor. If ``df`` has an ``operations`` column, its rows are treated as pre-aggregated counts.
    """
    num_days = (last_day - first_day).days + 1
    history_df = df.filter(
        F.col("city").isNotNull() & to_business_day().between(first_day, last_day)
    )
    day_number = F.datediff(to_business_day(), F.lit(first_day)).alias("day")
    operation_count = (
        F.sum("operations").alias("operations")
        if "operations" in df.columns
        else operations()
    )
    daily_df = materialize(
        history_df.groupBy("city", day_number).agg(operation_count), "city-days"
    )
    totals = np.zeros(num_days)
    for day, volume in daily_df.groupBy("day").sum("operations").collect():
        totals[day] = volume

    decay = 0.5 ** (np.arange(num_days)[::-1] / HALF_LIFE_DAYS)
    weight = F.lit((decay / max(decay @ totals, 1e-9)).tolist())[F.col("day")]
    city_stats_df = daily_df.groupBy("city").agg(
        F.sum(weight * F.col("operations")).alias("recent_share"),
        (F.sum("operations") / max(float(totals.sum()), 1.0)).alias("share"),
        *(
            F.expr(
                f"sum(if(day % {DAYS_PER_WEEK} = {weekday}, operations, 0)) AS on_{weekday}"
            )
            for weekday in range(DAYS_PER_WEEK)
        ),
    )
    forecasts = []
    for day_offset, bank_volume in enumerate(_forecast_bank_totals(totals, horizon)):
        weekday = (num_days + day_offset) % DAYS_PER_WEEK
        baseline_volume = F.col("share") * float(totals[weekday::DAYS_PER_WEEK].sum())
        weekday_factor = (F.col(f"on_{weekday}") + PRIOR_OPERATIONS) / (
            baseline_volume + PRIOR_OPERATIONS
        )
        expected = (F.col("recent_share") * weekday_factor * bank_volume).alias(
            "expected_operations"
        )
        forecasts.append(
            F.struct(
                F.lit(last_day + timedelta(day_offset + 1)).alias("forecast_day"),
                expected,
            )
        )
    return city_stats_df.select("city", F.inline(F.array(*forecasts)))


def _forecast_bank_totals(totals: np.ndarray, horizon: int) -> list[float]:
    """Forecast bank-wide daily totals from same-weekday means, extrapolated at the median week-over-week growth rate."""
    weekly_change = np.log1p(totals[DAYS_PER_WEEK:]) - np.log1p(totals[:-DAYS_PER_WEEK])
    median_change = np.median(weekly_change) if len(weekly_change) else 0.0
    growth = np.clip(median_change / DAYS_PER_WEEK, -MAX_DAILY_GROWTH, MAX_DAILY_GROWTH)
    history_days = np.arange(len(totals))
    forecast = []
    for day in range(len(totals), len(totals) + horizon):
        reference_days = (
            history_days[day % DAYS_PER_WEEK :: DAYS_PER_WEEK]
            if len(history_days) >= DAYS_PER_WEEK
            else history_days
        )
        forecast.append(
            float(
                np.mean(
                    totals[reference_days] * np.exp(growth * (day - reference_days))
                )
            )
        )
    return forecast
