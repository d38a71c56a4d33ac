"""Check that behaviour features for large tables, computed with one sort per card, match the window-based results."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tillguard.models.features import with_behaviour_features
from tillguard.operators import key_sets
from tillguard.operators.timelines import UNSLICED_CARD_TIMELINES, Timelines

SPLIT_TIMELINES = replace(
    UNSLICED_CARD_TIMELINES,
    busy_keys=("busy",),
    cuts=(-6e9, 0.0, 6e8, 3e10),
    tie_cuts=((0, "1"), (0, "5")),
)


@pytest.fixture
def facts(spark):
    # Synthetic data with missing values and many transactions that share a timestamp or are exactly an hour apart.
    time_expr = (
        "TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL 10 MINUTES * (id % 101 - 20)"
    )
    return spark.range(0, 2000, 1, 2).selectExpr(
        "string(id) AS transaction_id",
        f"if(id % 97 = 0, NULL, {time_expr}) AS transaction_date",
        "if(id % 13 = 0, 'n/a', concat(id % 70 * 50, ',00', id % 10)) AS amount",
        "CASE WHEN id % 89 = 0 THEN NULL WHEN id % 5 = 0 THEN 'busy' ELSE string(hash(id) % 300) END AS card_num",
        "'PAYMENT' AS oper_type",
        "array('FAILURE', 'SUCCESS', NULL)[id % 3] AS oper_result",
    )


def assert_rows_approx_equal(actual, expected):
    assert actual.dtypes == expected.dtypes
    actual, expected = (
        sorted(df.collect(), key=lambda row: row.transaction_id)
        for df in (actual, expected)
    )
    assert expected and list(map(tuple, actual)) == [
        pytest.approx(tuple(row), abs=1e-9) for row in expected
    ]


@pytest.mark.parametrize(
    "cuts, wanted",
    [(UNSLICED_CARD_TIMELINES, "true"), (SPLIT_TIMELINES, "transaction_id LIKE '1%'")],
    ids=["all", "cut"],
)
def test_large_table_features_match_window_based_features(
    facts, monkeypatch, cuts, wanted
):
    expected_df = with_behaviour_features(
        facts, UNSLICED_CARD_TIMELINES, wanted=F.expr(wanted)
    )
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)
    monkeypatch.delattr(Timelines, "annotate")
    assert_rows_approx_equal(
        with_behaviour_features(
            facts, replace(cuts, total=2000), wanted=F.expr(wanted)
        ),
        expected_df,
    )


def test_card_filter_false_positives_do_not_affect_means(facts):
    selected_df = facts.filter("card_num IS NULL OR card_num LIKE '1%'")
    actual_df = with_behaviour_features(
        facts, UNSLICED_CARD_TIMELINES, cards=selected_df.select("card_num").distinct()
    )
    assert_rows_approx_equal(
        actual_df, with_behaviour_features(selected_df, UNSLICED_CARD_TIMELINES)
    )
