"""Approximate queries based on sketches, and machine learning queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.analytics import sketches
from tillguard.functions.amounts import amount_value
from tillguard.models import forecast, rule_mining, scoring, segments
from tillguard.models.features import with_behaviour_features
from tillguard.operators.history import with_city
from tillguard.queries.inputs import Extracts, create_temp_warehouse
from tillguard.rules import documented
from tillguard.scratch import create_scratch_path


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cards per terminal and week, and bank-wide, from stored daily sketches."""
    warehouse = create_temp_warehouse(spark)
    warehouse.append(
        sketches.CARD_SKETCHES,
        sketches.build_daily_card_sketches(Extracts(spark, data_dir).transactions),
    )
    return sketches.active_cards(warehouse.read(sketches.CARD_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts by operation type and result, for setting limits."""
    return sketches.estimate_amount_quantiles(Extracts(spark, data_dir).facts)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards and terminals that account for a large share of all transactions."""
    return sketches.find_heavy_hitters(Extracts(spark, data_dir).transactions)


def blacklist_prescreen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client passports that may be blacklisted according to a stored Bloom filter."""
    extracts = Extracts(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    warehouse.replace(
        sketches.BLACKLIST_FILTER,
        sketches.build_blacklist_bloom_filter(extracts.blacklist),
    )
    passports = (
        extracts.read(schemas.STG_CLIENTS)
        .groupBy("passport_num")
        .count()
        .toDF("passport", "client_rows")
    )
    return sketches.apply_bloom_filter(
        passports, warehouse.read(sketches.BLACKLIST_FILTER)
    )


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2024, 3, 20),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a model on labelled deliveries before ``score_from``, then score those from that date on."""
    extracts = Extracts(spark, data_dir)
    features = with_behaviour_features(
        extracts.facts, extracts.timelines, keep=["create_dt"]
    )
    in_scoring_period = F.col("create_dt") >= F.lit(score_from)
    model = scoring.train_fraud_model(
        features.filter(~in_scoring_period), extracts.reviews
    )
    model.save(model_path or create_scratch_path(spark, "fraud-model"))
    return scoring.predict_fraud_scores(features.filter(in_scoring_period), model)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction from amount, time and velocity features."""
    extracts = Extracts(spark, data_dir)
    return scoring.compute_anomaly_scores(
        with_behaviour_features(extracts.facts, extracts.timelines)
    )


def card_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four behavioural segments for peer comparison."""
    return segments.with_segment(
        segments.build_card_profiles(Extracts(spark, data_dir).facts)
    )


def city_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 24),
    last_day: date = date(2024, 3, 22),
) -> DataFrame:
    """Forecast daily transaction counts per city for the week after the training period."""
    extracts = Extracts(spark, data_dir)
    volumes = forecast.count_daily_terminal_operations(
        extracts.facts, first_day, last_day
    )
    return forecast.forecast_city_operations(
        with_city(volumes, extracts.terminal_history), first_day, last_day
    )


def learned_rule_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine short, interpretable rules that detect confirmed fraud missed by the four documented rules."""
    extracts = Extracts(spark, data_dir)
    evaluated = documented.with_rule_flags(extracts.bank()).withColumn(
        "flagged", documented.is_flagged()
    )
    features = with_behaviour_features(
        evaluated, extracts.timelines, ["amount", "flagged"], wanted=~F.col("flagged")
    )
    return rule_mining.mine_rule_candidates(
        features.withColumn("amount_value", amount_value()), extracts.reviews
    )
