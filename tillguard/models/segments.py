"""Cluster cards into segments with similar usage patterns."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import is_decline, operations
from tillguard.functions.amounts import amount_value
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.scratch import materialize_with_metrics
from tillguard.session import run_concurrently

FEATURE_COLUMNS = ("log_amount", "decline_share", "cash_share")
CASH_OPERATION = "WITHDRAW"
# A standard deviation below this is floating-point noise in a constant feature.
MIN_STDDEV = 1e-9


def build_card_profiles(
    facts: DataFrame,
    min_operations: int = 10,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each card's mean log amount, decline rate and cash withdrawal share.

    Only facts with a parseable amount are used. Cards with fewer than ``min_operations`` of them are excluded.
    """
    valid_facts = facts.withColumn("amount_value", amount_value()).filter(
        "card_num IS NOT NULL AND amount_value IS NOT NULL"
    )
    profiles = valid_facts.groupBy("card_num").agg(
        operations(),
        F.avg(F.log1p(F.abs("amount_value"))).alias("log_amount"),
        F.avg(is_decline(settings).cast("int")).alias("decline_share"),
        F.avg(F.col("oper_type").eqNullSafe(CASH_OPERATION).cast("int")).alias(
            "cash_share"
        ),
    )
    return profiles.filter(F.col("operations") >= min_operations)


def with_segment(
    profiles: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each card's ``segment`` using k-means on standardised features, keeping the run with the lowest cost."""
    moments = {
        name: F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS
    }
    profiles, metrics = materialize_with_metrics(
        profiles, "card-profiles", cards=F.count("*"), **moments
    )
    if metrics["cards"] < 2:
        return profiles.withColumn("segment", F.lit(0))
    standardised = (_standardise(name, *metrics[name]) for name in FEATURE_COLUMNS)
    points = profiles.withColumn("features", array_to_vector(F.array(*standardised)))
    estimators = (
        KMeans(k=num_segments, predictionCol="segment", tol=0.01, seed=seed)
        for seed in range(num_runs)
    )
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(points).drop("features")


def _standardise(column: str, mean: float, stddev: float) -> Column:
    return (F.col(column) - mean) / stddev if stddev > MIN_STDDEV else F.lit(0.0)
