"""Validate sketches against exact results and models against holdout data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.comparison import run_sql
from tests.samples import (
    at,
    make_edge_case_tables,
    count_rows,
    make_transaction,
    write_tables,
)
from tillguard import schemas
from tillguard.analytics import sketches
from tillguard.models.features import with_behaviour_features
from tillguard.models.rule_mining import Conditions
from tillguard.models.scoring import predict_fraud_scores
from tillguard.models.segments import FEATURE_COLUMNS
from tillguard.queries import estimates
from tillguard.queries.inputs import Extracts
from tillguard.queries.inputs_sql import (
    LOCATED_FACTS,
    TIMELINE_FACTS,
    UNIQUE_FACTS,
    VERDICTS,
)
from tillguard.queries.rules_sql import DOCUMENTED_HITS
from tillguard.sources.extracts import FRAUD_REVIEWS


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def beside(result_df, data_dir: str, sql: str, join_keys: list[str]) -> pd.DataFrame:
    """Join a result to the reference SQL output, asserting that their keys match one-to-one."""
    expected_pdf = run_sql(data_dir, sql).to_pandas()
    joined_pdf = (
        result_df.toArrow()
        .to_pandas()
        .merge(expected_pdf, "outer", join_keys, indicator=True, validate="1:1")
    )
    assert len(joined_pdf) and (joined_pdf["_merge"] == "both").all()
    return joined_pdf


def area_under_curve(pdf: pd.DataFrame, score_col: str) -> float:
    labelled_pdf = pdf.dropna(subset="is_fraud")
    is_fraud = labelled_pdf["is_fraud"].astype(bool)
    return (
        labelled_pdf[score_col].rank()[is_fraud].mean() - (is_fraud.sum() + 1) / 2
    ) / (~is_fraud).sum()


def test_active_cards(spark, data_dir):
    sql = """SELECT date_trunc('week', transaction_date)::DATE AS week_start, terminal,
                    count(DISTINCT card_num) AS exact
             FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL AND transaction_date IS NOT NULL
             GROUP BY GROUPING SETS ((week_start, terminal), (week_start))"""
    pdf = beside(
        estimates.approx_active_cards(spark, data_dir),
        data_dir,
        sql,
        ["week_start", "terminal"],
    )
    assert (
        (pdf["active_cards"] - pdf["exact"]).abs() <= np.maximum(0.05 * pdf["exact"], 1)
    ).all()


def test_amount_quantiles(spark, data_dir):
    sql = f"""SELECT oper_type, oper_result, list(amount_value) AS amounts
              FROM ({UNIQUE_FACTS}) WHERE amount_value IS NOT NULL GROUP BY ALL"""
    pdf = beside(
        estimates.approx_amount_quantiles(spark, data_dir),
        data_dir,
        sql,
        ["oper_type", "oper_result"],
    )
    for row in pdf.itertuples():
        assert row.operations == len(row.amounts)
        for name, rank in sketches.QUANTILES.items():
            estimate = getattr(row, name)
            assert estimate in row.amounts
            assert (row.amounts < estimate).mean() <= rank + 0.002 and (
                row.amounts <= estimate
            ).mean() >= rank - 0.002


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    card_expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 750 IN (1, 2) THEN 'warm'
                   WHEN id % 1200 = 4 THEN 'mild' ELSE string(id) END"""
    df = spark.range(300_000).selectExpr(
        f"{card_expr} AS card_num", "if(id < 10, 'T1', NULL) AS terminal"
    )
    actual = {
        row.key_value: row.estimated_rows
        for row in sketches.find_heavy_hitters(df).collect()
    }
    assert (
        actual == pytest.approx({"hot": 100_000, "warm": 800, "T1": 10}, abs=300)
        and actual["T1"] == 10
    )


def test_blacklist_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    passports_df = spark.range(100_000).selectExpr("string(id) AS passport")
    bloom_filter = sketches.build_blacklist_bloom_filter(
        passports_df.where("passport LIKE '%7'")
    )
    matches = count_rows(
        sketches.apply_bloom_filter(passports_df, bloom_filter), "passport"
    )
    assert (
        sum(passport.endswith("7") for passport in matches) == 10_000
        and len(matches) < 10_000 + 180
    )


def test_prescreen_counts_blacklisted_client_rows(spark, data_dir):
    sql = """SELECT passport_num, count(*) FROM bank_clients
             WHERE passport_num IN (SELECT passport FROM passport_blacklist) GROUP BY ALL"""
    expected = {tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()}
    actual = count_rows(estimates.blacklist_prescreen(spark, data_dir))
    assert (
        expected and expected <= actual.keys() and actual.total() <= len(expected) + 3
    )


def test_fraud_model_ranks_holdout_data_and_reproduces_scores_after_reload(
    spark, medium_data, tmp_path
):
    scores_df = estimates.fraud_score_model(
        spark, medium_data, model_path=str(tmp_path / "model")
    )
    sql = f"""SELECT transaction_id, is_fraud FROM ({UNIQUE_FACTS}) LEFT JOIN ({VERDICTS}) USING (transaction_id)
              WHERE file_date >= '2024-03-20'"""
    pdf = beside(scores_df, medium_data, sql, ["transaction_id"])
    assert (
        pdf["fraud_score"].between(0, 1).all()
        and area_under_curve(pdf, "fraud_score") > 0.85
    )

    extracts = Extracts(spark, medium_data)
    holdout_df = with_behaviour_features(
        extracts.facts, extracts.timelines, ["create_dt"]
    ).where("create_dt >= '2024-03-20'")
    rescored_df = predict_fraud_scores(
        holdout_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert dict(rescored_df.collect()) == pytest.approx(dict(scores_df.collect()))


def test_fraud_model_does_not_leak_holdout_labels(spark, awkward_data, tmp_path):
    scores = dict(estimates.fraud_score_model(spark, awkward_data).collect())
    tables = make_edge_case_tables()
    tables[FRAUD_REVIEWS] += [
        (transaction_id, date(2024, 4, 1), True) for transaction_id in scores
    ]
    assert all(0 <= score <= 1 for score in scores.values())
    assert dict(
        estimates.fraud_score_model(spark, write_tables(tmp_path, tables)).collect()
    ) == pytest.approx(scores)


def test_anomaly_scores_cover_all_timeline_facts_and_predict_fraud(
    spark, data_dir, medium_data
):
    sql = f"SELECT transaction_id, is_fraud FROM ({TIMELINE_FACTS}) LEFT JOIN ({VERDICTS}) USING (transaction_id)"
    pdf = beside(
        estimates.transaction_anomaly_scores(spark, data_dir),
        data_dir,
        sql,
        ["transaction_id"],
    )
    assert np.isfinite(pdf["anomaly_score"]).all()
    assert data_dir != medium_data or area_under_curve(pdf, "anomaly_score") > 0.8


def test_segment_inertia_is_close_to_best_reference_kmeans_run(spark, medium_data):
    sql = f"""SELECT card_num, count(*) AS n, avg(ln(1 + abs(amount_value))) AS a,
                     count(*) FILTER (oper_result = 'FAILURE') / n AS b,
                     count(*) FILTER (oper_type = 'WITHDRAW') / n AS c
              FROM ({UNIQUE_FACTS}) WHERE card_num IS NOT NULL AND amount_value IS NOT NULL
              GROUP BY card_num HAVING n >= 10"""
    pdf = beside(
        estimates.card_behaviour_segments(spark, medium_data),
        medium_data,
        sql,
        ["card_num"],
    )
    np.testing.assert_allclose(
        pdf[["operations", *FEATURE_COLUMNS]], pdf[["n", "a", "b", "c"]]
    )
    points = pdf[list(FEATURE_COLUMNS)].to_numpy()
    points = (points - points.mean(0)) / points.std(0)

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
            for label in set(labels)
        )

    def run_kmeans(seed: int) -> np.ndarray:
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        return labels

    assert set(pdf["segment"]) == {0, 1, 2, 3}
    assert compute_inertia(pdf["segment"].to_numpy()) <= 1.1 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(30)
    )


@pytest.mark.parametrize("cards", [1, 3])
def test_cards_with_identical_features_share_a_segment(spark, tmp_path, cards):
    rows = [make_transaction(i, at(1, "10:00"), f"K{i % cards}") for i in range(30)]
    data_dir = write_tables(tmp_path, {schemas.STG_TRANSACTIONS: rows})
    assert count_rows(
        estimates.card_behaviour_segments(spark, data_dir), "segment"
    ) == {0: cards}


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, medium_data):
    sql = f"""WITH volumes AS (
                  SELECT city, event_day, count(*) AS n FROM ({LOCATED_FACTS}) WHERE city IS NOT NULL GROUP BY ALL)
              SELECT g.city, forecast_day, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS week_before
              FROM (SELECT city, DATE '2024-03-23' + unnest([0, 1, 2, 3, 4, 5, 6]) AS forecast_day
                    FROM (SELECT DISTINCT city FROM volumes WHERE event_day BETWEEN '2024-02-24' AND '2024-03-22')) g
              LEFT JOIN volumes a ON a.city = g.city AND a.event_day = forecast_day
              LEFT JOIN volumes b ON b.city = g.city AND b.event_day = forecast_day - 7"""
    pdf = beside(
        estimates.city_volume_forecast(spark, data_dir),
        data_dir,
        sql,
        ["city", "forecast_day"],
    )
    assert (
        np.isfinite(pdf["expected_operations"]).all()
        and (pdf["expected_operations"] >= 0).all()
    )
    error, naive_error = (
        (pdf[forecast_col] - pdf["actual"]).abs().sum()
        for forecast_col in ("expected_operations", "week_before")
    )
    assert data_dir != medium_data or error < naive_error


def test_learned_rules_generalise_to_holdout_cards(spark, medium_data):
    sql = f"""SELECT avg(is_fraud::INTEGER) FROM ({UNIQUE_FACTS}) JOIN ({VERDICTS}) USING (transaction_id)
              WHERE transaction_id NOT IN (SELECT transaction_id FROM ({DOCUMENTED_HITS}))"""
    base_rate = run_sql(medium_data, sql)[0][0].as_py()
    rules = (
        estimates.learned_rule_candidates(spark, medium_data)
        .orderBy("rule_rank")
        .collect()
    )
    assert [rule.rule_rank for rule in rules] == list(range(1, len(rules) + 1))
    assert all(rule.rule and rule.rule_sql.count(" AND ") <= 2 for rule in rules)
    assert (
        rules[0].holdout_precision > 3 * base_rate
        and rules[-1].holdout_recall_so_far > 0.5
    )


def test_rule_thresholds_scale_with_training_data(spark):
    for scale in (1, 1000):
        feature_exprs = (
            f"(id + 1) * {scale} AS amount_value",
            "0d AS amount_excess",
            "double(NULL) AS haste",
        )
        conditions = Conditions.learn(
            spark.range(100).selectExpr(*feature_exprs, "int(3 + id / 5) AS hour")
        ).sql
        assert {
            f"for {threshold * scale:,} or more" for threshold in (50, 75, 90)
        } < conditions.keys()
        assert conditions["before 04:00"] == "hour < 4" and not any(
            "haste" in sql for sql in conditions.values()
        )
