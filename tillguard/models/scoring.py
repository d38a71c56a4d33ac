"""Transaction scoring: a supervised fraud model trained on analyst verdicts, and an unsupervised anomaly score."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import resolve_verdicts
from tillguard.scratch import materialize_with_metrics

OPERATION_TYPES = ("PAYMENT", "WITHDRAW", "DEPOSIT", "TRANSFER", "REFUND")
# Model features, mapped to the default values used to impute nulls.
FEATURE_DEFAULTS = {
    "log_amount": -1,
    "amount_excess": 0,
    "is_even_amount": 0,
    "hour": 12,
    "log_gap": 20,
    "haste": 0,
    "recent_operations": 0,
    "declined": 0,
    "after_decline": 0,
    "card_operations": 0,
    **{f"oper_type = '{oper_type}'": 0 for oper_type in OPERATION_TYPES},
}


def train_fraud_model(
    features: DataFrame, reviews: DataFrame, seed: int = 0
) -> PipelineModel:
    """Train a random forest on the labelled facts. If there are none, return a model that always scores 0.5.

    Regressing on a 0/1 label makes the prediction a fraud rate and allows training data with only one class.
    """
    labelled = features.join(resolve_verdicts(reviews), "transaction_id").selectExpr(
        "double(is_fraud) AS label", *_feature_expressions()
    )
    training, metrics = materialize_with_metrics(
        labelled, "examples", rows=F.count("*")
    )
    if not metrics["rows"]:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5d AS fraud_score FROM __THIS__")]
        )
    assembler = VectorAssembler(inputCols=training.columns[1:], outputCol="features")
    forest = RandomForestRegressor(
        predictionCol="fraud_score",
        numTrees=24,
        maxDepth=7,
        minInstancesPerNode=5,
        seed=seed,
    )
    return Pipeline(stages=[assembler, forest]).fit(training)


def predict_fraud_scores(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict a ``fraud_score`` between 0 and 1 for each transaction from its behaviour features."""
    scored = model.transform(
        features.selectExpr("transaction_id", *_feature_expressions())
    )
    return scored.selectExpr(
        "transaction_id", "least(greatest(fraud_score, 0d), 1d) AS fraud_score"
    )


def compute_anomaly_scores(features: DataFrame) -> DataFrame:
    """Compute an ``anomaly_score`` for each transaction that has a card number and a timestamp.

    The score sums three terms: how far the amount is above the card's baseline, how far the time since the
    previous transaction is below it (both in standard deviations), and the log rarity of the transaction's hour
    relative to the peak hour.
    """
    scorable = features.filter("card_num IS NOT NULL AND hour IS NOT NULL")
    hourly_counts_expr = F.array(
        *(F.expr(f"count_if(hour = {hour})") for hour in range(24))
    )
    global_stats = scorable.agg(
        F.stddev_pop("amount_excess"), F.stddev_pop("haste"), hourly_counts_expr
    )
    amount_stddev, gap_stddev, hourly_counts = global_stats.first()
    hour_rarity = F.lit(
        [(max(hourly_counts) + 1) / (count + 1) for count in hourly_counts]
    )
    score = (
        F.greatest(F.col("amount_excess") / max(amount_stddev or 0.0, 0.1), F.lit(0.0))
        + F.greatest(F.col("haste") / max(gap_stddev or 0.0, 0.1), F.lit(0.0))
        + F.log(hour_rarity[F.col("hour")])
    )
    return scorable.select("transaction_id", "card_num", score.alias("anomaly_score"))


def _feature_expressions() -> list[str]:
    return [
        f"coalesce(double({feature}), {default}) AS input_{i}"
        for i, (feature, default) in enumerate(FEATURE_DEFAULTS.items())
    ]
