"""Check that timeline measures match a plain Python reference regardless of how timelines are partitioned."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.samples import make_dataframe
from tillguard.functions.times import epoch_micros
from tillguard.operators.timelines import (
    Predecessors,
    RecentCounts,
    RunningTotal,
    Timelines,
)
from tillguard.schemas import TableSpec

EVENTS = TableSpec(
    "events",
    {
        "transaction_id": "string",
        "key": "string",
        "time": "timestamp_ntz",
        "city": "string",
        "size": "bigint",
    },
)
EPOCH = datetime(1970, 1, 1)

seconds = st.integers(-12, 12)
event = st.tuples(
    st.sampled_from(["busy"] * 5 + ["calm", None]),
    seconds | st.sampled_from([0, 0, 0, None]),
    st.sampled_from(["X", "Y", None]),
    st.integers(1, 3),
)
event_lists = st.lists(event, min_size=25, max_size=50)
time_boundaries = st.sets(seconds, min_size=1, max_size=20)
tie_boundaries_at_zero = st.just(()) | st.sets(
    st.integers(0, 30), min_size=1, max_size=5
)
property_test_settings = settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


def annotate_events(spark, events, boundaries, tie_boundaries, *measures) -> list:
    rows = [
        (
            f"{n:03d}",
            key,
            None if offset is None else EPOCH + timedelta(seconds=offset),
            *rest,
        )
        for n, (key, offset, *rest) in enumerate(events)
    ]
    timelines = Timelines(
        "key",
        "time",
        busy_keys=("busy",),
        cuts=tuple(sorted(boundary * 1e6 for boundary in boundaries)),
        tie_cuts=tuple((0, f"{event_id:03d}") for event_id in tie_boundaries),
    )
    annotated_rows = timelines.annotate(
        make_dataframe(spark, EVENTS, rows), *measures, keep_unplaced=True
    ).collect()
    assert sorted(row.transaction_id for row in annotated_rows) == [
        row[0] for row in rows
    ]
    return annotated_rows


def get_timeline(row, rows) -> list:
    same_key_rows = [
        other for other in rows if other.key and other.time and other.key == row.key
    ]
    return sorted(same_key_rows, key=lambda other: (other.time, other.transaction_id))


@property_test_settings
@given(event_lists, time_boundaries, tie_boundaries_at_zero, st.integers(0, 9))
def test_recent_counts(spark, events, boundaries, tie_boundaries, lookback_seconds):
    lookback = timedelta(seconds=lookback_seconds)
    measures = (
        RecentCounts({"near": lookback}, simultaneous=True),
        RecentCounts({"away": lookback}, differing_in="city", weight="size"),
    )
    rows = annotate_events(spark, events, boundaries, tie_boundaries, *measures)
    for row in rows:
        if row.key and row.time:
            window_rows = [
                other
                for other in get_timeline(row, rows)
                if row.time - lookback <= other.time <= row.time
            ]
            other_city_weights = [
                other.size
                for other in window_rows
                if other.time < row.time
                and row.city
                and other.city not in (row.city, None)
            ]
            assert (row.near, row.away) == (len(window_rows), sum(other_city_weights))
        else:
            assert (row.near, row.away) == (None, None)


@property_test_settings
@given(event_lists, time_boundaries, tie_boundaries_at_zero)
def test_predecessors_and_running_totals_combined_with_recent_counts(
    spark, events, boundaries, tie_boundaries
):
    measures = (
        Predecessors(["transaction_id", "city"], 3),
        RunningTotal("total", "size"),
        RecentCounts({"near": timedelta(seconds=5)}),
    )
    rows = annotate_events(spark, events, boundaries, tie_boundaries, *measures)
    for row in (row for row in rows if row.key and row.time):
        timeline = get_timeline(row, rows)
        preceding = timeline[: timeline.index(row)]
        assert row.total == row.size + sum(other.size for other in preceding)
        for lag in (1, 2, 3):
            expected = (
                (preceding[-lag].transaction_id, preceding[-lag].city)
                if lag <= len(preceding)
                else (None, None)
            )
            assert (
                row[f"transaction_id_back_{lag}"],
                row[f"city_back_{lag}"],
            ) == expected


@pytest.mark.parametrize(
    "pause",
    ["60", "0.00001", "0"],
    ids=["over weeks", "within a second", "in one instant"],
)
def test_hot_key_is_split_into_balanced_slices(spark, pause):
    df = spark.range(60_000).selectExpr(
        "string(id) AS transaction_id",
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key",
        f"TIMESTAMP_NTZ'2024-03-01 00:00:00' + INTERVAL '{pause}' SECOND * id AS time",
    )
    timelines = Timelines.fit(df, "key", "time", slice_rows=1000)
    sliced_df = timelines.with_slice(
        df.withColumn("_at", epoch_micros("time")), "slice"
    )
    assert timelines.busy_keys == ("hot",) and bool(timelines.tie_cuts) == (
        pause == "0"
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 2500
    )


def test_fit_detects_skew_from_duplicate_rows(spark):
    constant_exprs = (
        "'hot' AS key",
        "'1' AS transaction_id",
        "TIMESTAMP_NTZ'2024-03-01 00:00:00' AS time",
    )
    assert Timelines.fit(
        spark.range(10_000).selectExpr(*constant_exprs), "key", "time", slice_rows=1000
    ).tie_cuts
