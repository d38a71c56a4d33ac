"""Test the physical plan properties required to run at scale."""

from __future__ import annotations

import re
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.samples import count_rows, march
from tillguard import schemas
from tillguard.functions.times import epoch_micros
from tillguard.operators import key_sets, keys, timelines
from tillguard.operators.keys import lookup_join
from tillguard.operators.timelines import Timelines
from tillguard.plans.loading import load_transactions, load_warehouse
from tillguard.plans.presets import DOCUMENTED
from tillguard.queries import activity, desk, quality, rules
from tillguard.queries.inputs import Extracts
from tillguard.rules import documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS
from tillguard.rules.rescoring import LastRun, Scope
from tillguard.sources.tables import Batch, Warehouse

SKEW_TEST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


@pytest.fixture
def small_skew(spark):
    original_conf = {name: spark.conf.get(name, None) for name in SKEW_TEST_CONF}
    for name, value in SKEW_TEST_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.mark.parametrize(
    "query",
    [
        rules.fraud_hit_counts,
        desk.rule_overlap,
        desk.city_window_sweep,
        activity.city_change_pairs,
        quality.missing_feed_days,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, small_data, plan, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Pandas", plan(query(spark, small_data))
    )


def test_all_four_rules_share_one_scan_and_one_shuffle_by_card(spark, small_data, plan):
    plan_text = plan(documented.judge(Extracts(spark, small_data).bank()))
    assert len(re.findall(r"FileScan parquet \[transaction_id", plan_text)) == 1
    assert (
        len(re.findall(r"Exchange hashpartitioning\(card_num#\d+, _slice", plan_text))
        == 1
    )


def test_overlapping_slices_use_a_single_scan(spark, small_data, plan):
    extracts = Extracts(spark, small_data)
    sliced_timelines = Timelines.fit(
        extracts.transactions, "card_num", "transaction_date", slice_rows=60
    )
    assert (
        sliced_timelines.busy_keys
        and plan(documented.probing_chain(extracts.facts, sliced_timelines)).count(
            "FileScan"
        )
        == 1
    )


def test_slice_size_is_bounded_for_large_tables(spark, monkeypatch):
    monkeypatch.setattr(timelines, "USUAL_SLICES", 2)
    monkeypatch.setattr(timelines, "MAX_SLICE_ROWS", 1000)
    time_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '1970-01-01') AS time"
    df = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key",
        time_expr,
        "string(id) AS transaction_id",
    )
    sliced_df = Timelines.fit(df, "key", "time").with_slice(
        df.withColumn("_at", epoch_micros("time")), "slice"
    )
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 3000
    )


def test_ids_are_partially_deduplicated_before_shuffle(spark, small_data, plan):
    assert re.search(
        r"Exchange hashpartitioning\(transaction_id.*\n.*WindowGroupLimit.*Partial",
        plan(Extracts(spark, small_data).facts),
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, plan, small_skew
):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2000).groupBy(F.expr("id % 1000 AS key")).count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.max("value"), F.sum("count").alias("total"))
    )
    assert sum(row.total for row in totals_df.collect()) == 400_000
    assert "skew=true" in plan(totals_df)


def test_rescoring_prunes_unaffected_day_partitions(spark, small_data, warehouse, plan):
    load_transactions(warehouse, Batch(Extracts(spark, small_data).transactions, "all"))
    facts_df = warehouse.read(schemas.FACT_TRANSACTIONS)
    scope = Scope(
        facts_df.where(F.col("transaction_day") == march(5)), DEFAULT_SETTINGS.reach
    )
    assert re.search(
        r"PartitionFilters: \[.*transaction_day.* IN ",
        plan(scope.context(facts_df), "formatted"),
    )


def count_shuffled_rows(spark) -> int:
    """Return the total shuffle write records for the current job group, read from Spark's status store."""
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(
        spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    return sum(attempt.shuffleWriteRecords() for attempt in attempts)


def test_fact_load_shuffle_does_not_grow_with_history_size(spark, tmp_path, small_skew):
    def make_batch(ids_df, day: int) -> Batch:
        values = {
            "transaction_id": F.md5(F.col("id").cast("string")),
            "file_date": F.lit(march(day)),
        }
        columns = schemas.STG_TRANSACTIONS.columns.items()
        typed_columns = [
            values.get(name, F.lit(None)).cast(data_type).alias(name)
            for name, data_type in columns
        ]
        return Batch(ids_df.select(typed_columns), str(day))

    shuffle_counts = []
    for history_size in (5_000, 200_000):
        warehouse = Warehouse(spark, str(tmp_path / str(history_size)))
        load_transactions(warehouse, make_batch(spark.range(history_size), 1))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", warehouse.location)
        try:
            assert (
                load_transactions(warehouse, make_batch(spark.range(-2000, 50), 29))
                == 2000
            )
            shuffle_counts.append(count_shuffled_rows(spark))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 2000 < shuffle_counts[1] < 1.05 * shuffle_counts[0]


def test_filter_exceeding_broadcast_limit_is_applied_in_multiple_passes(
    spark, monkeypatch, small_skew
):
    monkeypatch.setattr(key_sets, "BLOCKS_PER_PASS", 40)
    key_set = key_sets.KeySet(spark.range(0, 100_000, 50), ["id"])
    df = spark.range(-5, 100_005)
    assert count_rows(key_set.matches(df), "id") == dict.fromkeys(
        range(0, 100_000, 50), 1
    )
    assert key_set.candidates(df).count() < 2100


def test_historical_fact_scan_is_pruned_to_affected_days_and_cards(
    spark, small_data, warehouse, plan
):
    load_warehouse(warehouse, DOCUMENTED, Extracts(spark, small_data))
    current = Bank.stored(warehouse, cut=False)
    empty_facts_df = warehouse.table(schemas.FACT_TRANSACTIONS).empty()
    assert "Scan parquet" not in plan(
        LastRun(current, empty_facts_df).touched_facts(current), "formatted"
    )

    counts_by_card = count_rows(
        current.facts.join(
            current.holders.where("valid_to > '2024-04-01'"), "card_num"
        ),
        "card_num",
    )
    card = max(counts_by_card, key=counts_by_card.get)
    previous_valid_to = F.when(F.col("card_num") == card, march(20)).otherwise(
        F.col("valid_to")
    )
    previous = replace(
        current, holders=current.holders.withColumn("valid_to", previous_valid_to)
    )
    affected_df = LastRun(previous, empty_facts_df).touched_facts(current)
    plan_text = plan(affected_df, "formatted")
    assert re.search(
        r"PartitionFilters: .*transaction_day#\d+ >= 2024-03-20", plan_text
    )
    assert re.search(rf"PushedFilters: .*card_num,\[?{card}", plan_text)
    assert (
        affected_df.count()
        == current.facts.where(
            f"card_num = '{card}' AND transaction_day >= '2024-03-20'"
        ).count()
    )


def test_repeat_rows_shuffles_only_rows_exceeding_chunk_size(spark, plan, monkeypatch):
    monkeypatch.setattr(keys, "REPEAT_CHUNK", 4)
    df = spark.range(1, 14).selectExpr("id", "id AS times")
    assert re.search(
        r"(?s)Exchange.*Filter \(id#\d+L > 4\)", plan(keys.repeat_rows(df, "times"))
    )
    assert "Exchange" not in plan(
        keys.repeat_rows(df.where("id <= 4"), "times", most=4)
    )


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, small_skew):
    ranked_df = keys.with_global_row_number(
        spark.range(50_000), [F.desc("id")], "place"
    )
    assert count_rows(ranked_df.selectExpr("id + place")) == {(50_000,): 50_000}


def test_report_files_are_partitioned_by_date_and_sorted_by_passport(spark, small_data):
    files = rules.fraud_report_documented(spark, small_data).inputFiles()
    assert files and all("/report_dt=2024-03-29/" in path for path in files)
    for path in files:
        passports = pq.read_table(path, columns=["passport"])["passport"].to_pylist()
        assert passports == sorted(passports)
