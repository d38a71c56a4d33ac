"""Analyst feedback on the review queue, used to detect when a model needs retraining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.analytics.measures import resolve_verdicts


def summarize_queue_feedback(
    queue: DataFrame, facts: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare the verdicts on queued facts with those on the rest of the delivery, for each run date in ``queue``.

    ``queued`` counts the queued facts, ``decided`` those with a verdict, and ``confirmed`` those confirmed as fraud.
    ``other_decided`` and ``other_confirmed`` cover the rest of the delivery, including facts flagged by the rules.
    Each share is confirmed / decided, or null if none were decided. A ``queue_share`` that falls towards
    ``other_share`` indicates that the model has degraded.

    Args:
        facts: one row per transaction ID.
    """
    run_dates = [
        run_date for (run_date,) in queue.select("run_date").distinct().collect()
    ]
    delivered_df = facts.filter(F.col("create_dt").isin(run_dates)).selectExpr(
        "create_dt AS run_date", "transaction_id"
    )
    ranked_df = delivered_df.join(queue, ["run_date", "transaction_id"], "full")
    labeled_df = ranked_df.join(resolve_verdicts(reviews), "transaction_id", "left")
    is_queued = F.col("queue_rank").isNotNull()
    count_cols = (
        F.count_if(is_queued).alias("queued"),
        *_count_verdicts(is_queued),
        *_count_verdicts(~is_queued, "other_"),
    )
    share_cols = {
        "queue_share": F.try_divide("confirmed", "decided"),
        "other_share": F.try_divide("other_confirmed", "other_decided"),
    }
    return labeled_df.groupBy("run_date").agg(*count_cols).withColumns(share_cols)


def _count_verdicts(condition: Column, prefix: str = "") -> tuple[Column, Column]:
    is_decided = condition & F.col("is_fraud").isNotNull()
    is_confirmed = condition & F.col("is_fraud")
    return F.count_if(is_decided).alias(f"{prefix}decided"), F.count_if(
        is_confirmed
    ).alias(f"{prefix}confirmed")
