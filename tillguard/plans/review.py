"""Build the nightly analyst review queue from the highest-scoring new transactions that no rule flags."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.models.features import with_behaviour_features
from tillguard.models.scoring import predict_fraud_scores, train_fraud_model
from tillguard.operators.key_sets import KeySet
from tillguard.operators.keys import with_global_row_number
from tillguard.operators.timelines import plan_card_timelines
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.rules.rescoring import Scope, find_hits_in_scope
from tillguard.schemas import FACT_TRANSACTIONS, REVIEW_QUEUE
from tillguard.scratch import materialize_with_metrics, step_with_scratch
from tillguard.session import run_concurrently
from tillguard.sources.tables import Warehouse, Write

log = logging.getLogger(__name__)

QUEUED_PERCENT = 2
_QUEUED_DAYS = "queued_days"


@step_with_scratch()
def train_review_model(
    warehouse: Warehouse,
    reviews_df: DataFrame,
    cutoff_date: date,
    location: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> None:
    """Train a model on facts delivered and reviews completed before ``cutoff_date``, and save it to a new folder."""
    facts_df = warehouse.read(FACT_TRANSACTIONS).filter(
        F.col("create_dt") < F.lit(cutoff_date)
    )
    labels_df = reviews_df.filter(F.col("review_dt") < F.lit(cutoff_date))
    marked_df = KeySet(
        labels_df.select("transaction_id").distinct(), ["transaction_id"]
    ).mark(facts_df, "is_reviewed")
    features_df = with_behaviour_features(
        marked_df,
        plan_card_timelines(facts_df),
        ["is_reviewed"],
        settings,
        F.col("is_reviewed"),
    )
    train_fraud_model(features_df, labels_df).save(location)


@step_with_scratch()
def queue_for_review(
    spark: SparkSession,
    model_location: str,
    warehouse_location: str,
    run_date: date,
    settings: RuleSettings = DEFAULT_SETTINGS,
    percent: int = QUEUED_PERCENT,
) -> int:
    """Score a day's unflagged facts with a saved model, queue the top ``percent`` (rounded up) and return the count.

    Uses only data delivered up to ``run_date`` and does not retrain. Rerunning an already queued day is a no-op.
    """
    warehouse = Warehouse(spark, warehouse_location)
    queued_days = warehouse.table(REVIEW_QUEUE).notes.get(_QUEUED_DAYS, [])
    if str(run_date) in queued_days:
        return 0
    bank = Bank.stored(warehouse, cut=False).as_of(run_date)
    is_new = F.col("create_dt") == F.lit(run_date)
    new_facts_df = bank.facts.filter(is_new)

    def build_features() -> DataFrame:
        cards = KeySet(new_facts_df.select("card_num").distinct(), ["card_num"])
        card_history_df = cards.likely_matches(bank.facts).union(
            new_facts_df.filter("card_num IS NULL")
        )
        return with_behaviour_features(
            card_history_df,
            plan_card_timelines(bank.facts),
            ["create_dt"],
            settings,
            is_new,
            cards.keys,
        )

    def find_rule_hits() -> DataFrame:
        return find_hits_in_scope(Scope(new_facts_df, settings.reach), bank, settings)

    features_df, hits_df, model = run_concurrently(
        spark,
        build_features,
        find_rule_hits,
        lambda: PipelineModel.load(model_location),
    )
    scores_df = predict_fraud_scores(
        features_df.join(
            hits_df.select("transaction_id"), "transaction_id", "left_anti"
        ),
        model,
    )
    scores_df, metrics = materialize_with_metrics(
        scores_df, "scores", candidates=F.count("*")
    )
    ranked_df = with_global_row_number(
        scores_df, [F.desc("fraud_score"), "transaction_id"], "queue_rank"
    )
    queue_df = ranked_df.filter(
        100 * (F.col("queue_rank") - 1) < percent * metrics["candidates"]
    )
    metadata = (
        {_QUEUED_DAYS: [*queued_days, str(run_date)]} if metrics["candidates"] else {}
    )
    (queued_count,) = warehouse.write(
        Write(
            REVIEW_QUEUE,
            queue_df.withColumn("run_date", F.lit(run_date)),
            notes=metadata,
        )
    )
    log.info(
        "review queue of %s: %d of %d unflagged facts",
        run_date,
        queued_count,
        metrics["candidates"],
    )
    return queued_count
