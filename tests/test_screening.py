"""Large tables are pre-filtered before a shuffle. This must reduce the rows shuffled without changing results."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.test_execution_plans import count_shuffled_rows
from tillguard.analytics.activity import find_busy_periods
from tillguard.analytics.deliveries import profile_arrival_lag
from tillguard.models import forecast
from tillguard.models.features import PRIOR_OPERATIONS, with_behaviour_features
from tillguard.operators import history, key_sets, timelines
from tillguard.operators.facts import (
    DuplicateSplit,
    to_facts,
    first_delivery_facts,
    unique_facts,
)
from tillguard.operators.timelines import Predecessors, Timelines, plan_card_timelines
from tillguard.plans import loading
from tillguard.plans.loading import load_transactions, load_warehouse
from tillguard.plans.presets import CODED, DOCUMENTED
from tillguard.queries.activity import city_change_pairs
from tillguard.queries.inputs import Extracts
from tillguard.rules import coded, documented, rescoring
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS
from tillguard.schemas import FACT_TRANSACTIONS
from tillguard.session import with_setting
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import Batch
from tillguard.streaming import monitors


@pytest.fixture
def screening(monkeypatch):
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)


@pytest.fixture
def bloom_filters(spark, monkeypatch):
    monkeypatch.setattr(key_sets, "LISTED_KEYS", 0)
    with with_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def staged(spark):
    # Synthetic data: 100 duplicated IDs, one hot card, and some rows with a null ID, card or timestamp.
    return spark.range(0, 2000, 1, 2).selectExpr(
        "if(id = 500, NULL, string(id % 1900)) AS transaction_id",
        "if(id % 97 = 0, NULL, TIMESTAMP_NTZ'1970-01-01 00:00:00' + INTERVAL 1 MINUTE * id) AS transaction_date",
        "string(id % 70) AS amount",
        "CASE WHEN id % 89 = 0 THEN NULL WHEN id % 5 = 0 THEN 'busy' ELSE string(id * id % 401) END AS card_num",
        "'PAYMENT' AS oper_type",
        "if(id % 3 = 0, 'FAILURE', 'SUCCESS') AS oper_result",
        "'T1' AS terminal",
        "DATE'1970-01-02' + int(id % 3 = 0) AS file_date",
        "string(NULL) AS file_path",
    )


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_multi_pass_key_set_join_matches_left_join(spark, monkeypatch, bloom_filters):
    monkeypatch.setattr(key_sets, "BLOCKS_PER_PASS", 6)
    df = spark.range(0, 2000, 1, 2).selectExpr("nullif(id, 7) AS id")
    keys_df = spark.range(0, 2000, 10, 2).selectExpr("id", "-id AS value")
    assert collect_row_counts(
        key_sets.KeySet(keys_df, ["id"]).beside(df)
    ) == collect_row_counts(df.join(keys_df, "id", "left"))


def test_deduplication_ranks_only_rows_with_duplicate_ids(
    staged, screening, bloom_filters
):
    split = DuplicateSplit(staged)
    assert 200 <= split.contested.count() < 210
    for deduplicate in (unique_facts, first_delivery_facts):
        assert collect_row_counts(split.facts(deduplicate)) == collect_row_counts(
            deduplicate(staged)
        )


def test_arrival_lag_profile_avoids_grouping_all_rows_by_id(staged, monkeypatch):
    expected = collect_row_counts(profile_arrival_lag(staged))
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)
    profile_df = profile_arrival_lag(staged)
    assert collect_row_counts(profile_df) == expected and any(
        "contested-rows" in path for path in profile_df.inputFiles()
    )


def test_load_deduplicates_ids_with_bloom_filter(staged, warehouse, bloom_filters):
    load_transactions(warehouse, Batch(staged, "all"))
    assert collect_row_counts(
        warehouse.read(FACT_TRANSACTIONS).drop("transaction_day")
    ) == collect_row_counts(unique_facts(staged))
    path = warehouse.read(FACT_TRANSACTIONS).inputFiles()[0]
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_filtering_isolated_facts_preserves_bursts(staged, warehouse, screening):
    warehouse.append(FACT_TRANSACTIONS, to_facts(staged))
    with with_setting(warehouse.spark, timelines.SLICE_ROWS_SETTING, "50"):
        monitors.count_bursts(warehouse)
    expected = collect_row_counts(find_busy_periods(to_facts(staged)))
    assert (
        expected
        and collect_row_counts(ChangeLogTable(warehouse, monitors.CARD_BURSTS).read())
        == expected
    )


def test_filtering_isolated_facts_preserves_city_pairs(
    spark, awkward_data, monkeypatch
):
    expected = collect_row_counts(city_change_pairs(spark, awkward_data))
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)
    assert (
        expected
        and collect_row_counts(city_change_pairs(spark, awkward_data)) == expected
    )


def test_row_on_window_boundary_is_not_isolated(spark, screening):
    time_expr = "TIMESTAMP_NTZ'2024-03-10 01:30:00' + INTERVAL 1 SECOND * array(0, 3600, 7201, NULL, 0)[id] AS time"
    df = spark.range(5).selectExpr("id", "if(id < 4, 'calm', 'busy') AS key", time_expr)
    filtered_df = Timelines(
        "key", "time", busy_keys=("busy",), total=5
    ).without_lone_rows(df, timedelta(hours=1))
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 4]


def test_window_partition_count_scales_with_row_count(staged, monkeypatch, screening):
    monkeypatch.setattr(timelines, "TASK_ROWS", 50)
    assert (
        plan_card_timelines(staged)
        .annotate(staged, Predecessors(["amount"]))
        .rdd.getNumPartitions()
        >= 40
    )


def test_prefiltering_preserves_reports(spark, awkward_data, monkeypatch):
    unfiltered = Extracts(spark, awkward_data)
    expected = collect_row_counts(
        coded.counted_rows(unfiltered.bank(CODED))
    ), collect_row_counts(documented.report_rows(unfiltered.bank()))
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)
    coded_bank, documented_bank = Extracts(spark, awkward_data).screened_banks(
        DEFAULT_SETTINGS.reach
    )
    assert coded_bank.facts.count() < unfiltered.bank(CODED).facts.count()
    assert (
        collect_row_counts(coded.counted_rows(coded_bank)),
        collect_row_counts(documented.report_rows(documented_bank)),
    ) == expected


def test_facts_dropped_by_prefilter_are_not_flagged(spark, awkward_data, screening):
    bank = Extracts(spark, awkward_data).bank()
    actual_df = documented.with_rule_flags(bank)
    assert collect_row_counts(actual_df) == collect_row_counts(
        documented.judge(bank).select(*actual_df.columns)
    )


def test_card_statistics_include_unselected_facts_and_all_slices(staged, bloom_filters):
    facts_df = to_facts(staged)
    predicate = F.expr("transaction_id LIKE '1%'")
    sliced_timelines = Timelines(
        "card_num", "transaction_date", busy_keys=("busy",), cuts=(3e10, 6e10)
    )
    feature_rows = with_behaviour_features(
        facts_df, sliced_timelines, wanted=predicate
    ).collect()
    log_amounts = facts_df.selectExpr(
        "card_num", "log1p(double(amount)) AS size"
    ).collect()
    prior = (
        PRIOR_OPERATIONS
        * sum(log_amount for _, log_amount in log_amounts)
        / len(log_amounts)
    )
    assert len(feature_rows) == facts_df.filter(predicate).count()
    for row in feature_rows:
        card_values = [
            log_amount for card, log_amount in log_amounts if card == row.card_num
        ]
        expected = len(card_values), pytest.approx(
            (sum(card_values) + prior) / (len(card_values) + PRIOR_OPERATIONS)
        )
        assert (row.card_operations, row.usual_log_amount) == (
            expected if row.card_num else (None, None)
        )


def test_blacklist_removal_rescores_only_affected_cards(spark, small_data, warehouse):
    load_warehouse(warehouse, DOCUMENTED, Extracts(spark, small_data))
    previous, current = Bank.stored(warehouse, cut=False), Bank.stored(
        warehouse, cut=False
    )
    blacklisted_df = current.facts.join(current.owners, "card_num").filter(
        "transaction_day >= listed_from"
    )
    is_removed = F.col("passport") == blacklisted_df.agg(F.min("passport")).first()[0]
    current = replace(current, blacklist=current.blacklist.filter(~is_removed))
    last_run, current = rescoring.LastRun(
        previous, previous.facts.limit(0)
    ).sharing_holders(current)
    assert last_run.bank.holders is current.holders
    assert all(
        owners_df.filter(~is_removed).isEmpty()
        for owners_df in rescoring._owners_to_compare(last_run.bank, current)
    )
    expected_df = blacklisted_df.filter(is_removed).select(
        "card_num", "transaction_date"
    )
    assert collect_row_counts(last_run.touched_facts(current)) == collect_row_counts(
        expected_df
    )


def test_mark_close_flags_only_rows_with_different_trait_in_window(spark, screening):
    time_expr = "TIMESTAMP_NTZ'2024-03-10 00:00:00' + INTERVAL 10 MINUTES * pmod(hash(id), 120) AS time"
    trait_expr = "CASE WHEN id % 53 = 0 THEN NULL WHEN id % 23 = 0 THEN 'rare' ELSE 'usual' END AS trait"
    df = spark.range(800).selectExpr("string(id % 10) AS key", time_expr, trait_expr)
    max_gap = timedelta(hours=1)
    marked_rows = (
        Timelines("key", "time", total=800).mark_close(df, max_gap, df).collect()
    )
    assert 100 < sum(row.is_close for row in marked_rows) < 500
    for row in marked_rows:
        neighbours = [
            other
            for other in marked_rows
            if other.key == row.key and abs(other.time - row.time) <= max_gap
        ]
        assert row.is_close == any(
            not row.trait or other.trait != row.trait
            for other in neighbours
            if other is not row
        )


@pytest.mark.parametrize("most, coded_terminals", [(10, ["a", "b", "c"]), (2, [])])
def test_city_code_is_assigned_only_to_single_city_terminals(
    spark, monkeypatch, most, coded_terminals
):
    monkeypatch.setattr(history, "CODED_TERMINALS", most)
    values_sql = "('a', 'X'), ('a', NULL), ('b', 'X'), ('c', 'Y'), ('moved', 'X'), ('moved', 'Y')"
    versions_df = spark.sql(
        f"VALUES {values_sql} AS versions(terminal_id, terminal_city)"
    )
    facts_df = spark.sql(
        "SELECT explode(array('a', 'b', 'c', 'moved', 'unknown', NULL)) AS terminal"
    )
    codes = dict(history.with_city_code(facts_df, versions_df).collect())
    assert (
        len(codes) == 6
        and sorted(terminal for terminal, code in codes.items() if code is not None)
        == coded_terminals
    )
    assert not coded_terminals or codes["a"] == codes["b"] != codes["c"]


def test_reusable_bank_materializes_only_facts_with_duplicate_ids(
    spark, small_data, screening
):
    extracts = Extracts(spark, small_data)
    facts_df = extracts.reusable_bank().facts
    assert collect_row_counts(facts_df) == collect_row_counts(extracts.bank().facts)
    materialized_count = sum(
        pq.read_metadata(path).num_rows
        for path in facts_df.inputFiles()
        if "/facts/" in path
    )
    assert 0 < materialized_count < facts_df.count() / 10


def test_only_snapshot_rows_with_duplicate_keys_are_ranked(
    spark, awkward_data, monkeypatch, bloom_filters
):
    snapshots_df = Extracts(spark, awkward_data).snapshots
    original_preferred = history._preferred
    ranked_counts = []
    transforms = (
        history.snapshot_rows,
        history.rejected_snapshot_rows,
        history.full_history,
    )
    expected = [collect_row_counts(transform(snapshots_df)) for transform in transforms]
    monkeypatch.setattr(key_sets, "FEW_ROWS", 0)
    monkeypatch.setattr(
        history,
        "_preferred",
        lambda df: ranked_counts.append(df.count()) or original_preferred(df),
    )
    assert (
        all(expected)
        and [collect_row_counts(transform(snapshots_df)) for transform in transforms]
        == expected
    )
    assert 0 < max(ranked_counts) < snapshots_df.count() / 2


def test_duplicate_keys_are_returned_once_regardless_of_skew(
    spark, monkeypatch, screening
):
    monkeypatch.setattr(key_sets, "COUNTED_KEYS", 100)
    df = spark.range(3000).selectExpr(
        "CASE WHEN id < 1005 THEN id % 1000 WHEN id < 2500 THEN -1 END AS key"
    )
    assert sorted(
        key for (key,) in key_sets.find_duplicate_keys(df, ["key"], 3000).collect()
    ) == [-1, 0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    "file_rows, is_shuffled",
    [(100, False), (5000, True)],
    ids=["day by day", "scattered"],
)
def test_facts_clustered_by_day_are_written_without_shuffle(
    spark, staged, warehouse, monkeypatch, screening, file_rows, is_shuffled
):
    monkeypatch.setattr(loading, "FILE_ROWS", file_rows)
    delivery_date = F.expr(
        "coalesce(date(transaction_date), file_date) + int(amount = '7')"
    )
    staged = staged.withColumn("file_date", delivery_date)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", warehouse.location)
    try:
        load_transactions(warehouse, Batch(staged, "all"), unique=False)
        assert (count_shuffled_rows(spark) > 1.6 * 2000) == is_shuffled
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert collect_row_counts(
        warehouse.read(FACT_TRANSACTIONS).drop("transaction_day")
    ) == collect_row_counts(first_delivery_facts(staged))
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_duplicate_detection_parallelism_scales_with_id_count(
    spark, staged, monkeypatch, screening
):
    monkeypatch.setattr(key_sets, "COUNTED_KEYS", 50)
    assert (
        sum("/keys/" in path for path in DuplicateSplit(staged).facts().inputFiles())
        > 25
    )


def test_preaggregating_by_terminal_and_day_preserves_forecast(spark, small_data):
    extracts = Extracts(spark, small_data)
    date_range = (date(2024, 2, 24), date(2024, 3, 22))
    daily_counts_df = forecast.count_daily_terminal_operations(
        extracts.facts, *date_range
    )
    actual, expected = (
        sorted(
            forecast.forecast_city_operations(
                history.with_city(df, extracts.terminal_history), *date_range
            ).collect()
        )
        for df in (daily_counts_df, extracts.facts)
    )
    assert daily_counts_df.count() < extracts.facts.count() / 2
    assert expected and list(map(tuple, actual)) == [
        (city, day, pytest.approx(value)) for city, day, value in expected
    ]
