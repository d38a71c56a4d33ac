"""Compare every query with its reference SQL on the sample dataset, edge-case data and empty tables."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.samples import write_tables
from tillguard.operators import timelines
from tillguard.queries import (
    activity,
    activity_sql,
    desk,
    desk_sql,
    estimates,
    ingestion,
    ingestion_sql,
    networks,
    networks_sql,
    quality,
    quality_sql,
    rules,
    rules_sql,
    streams,
    streams_sql,
    upkeep,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    ingestion.extract_source_tables: ingestion_sql.SOURCE_CONTROL_TOTALS,
    ingestion.pending_feed_files: ingestion_sql.FILE_QUEUE,
    warehouse.load_warehouse: warehouse_sql.WAREHOUSE_ROW_COUNTS,
    warehouse.quarantine_summary: warehouse_sql.QUARANTINE_COUNTS,
    warehouse.dim_clients_refresh: warehouse_sql.CLIENT_DIMENSION,
    warehouse.dim_accounts_refresh: warehouse_sql.ACCOUNT_DIMENSION,
    warehouse.dim_cards_refresh: warehouse_sql.CARD_DIMENSION,
    warehouse.terminal_history_first_seen: warehouse_sql.FIRST_SEEN_HISTORY,
    warehouse.terminal_history_backfill: warehouse_sql.FULL_HISTORY,
    warehouse.terminal_history_daily_merge: warehouse_sql.MERGED_VERSIONS,
    warehouse.terminals_as_of: warehouse_sql.TERMINALS_IN_SERVICE,
    warehouse.latest_terminal_snapshot: warehouse_sql.LATEST_SNAPSHOT,
    warehouse.fact_transactions_load: warehouse_sql.FIRST_DELIVERY_FACT_TABLE,
    warehouse.fact_transactions_unique_load: warehouse_sql.UNIQUE_FACT_TABLE,
    warehouse.fact_blacklist_load: warehouse_sql.BLACKLIST_FACT_TABLE,
    warehouse.constraint_violations: warehouse_sql.VIOLATION_COUNTS,
    rules.rule_blacklisted_passport: rules_sql.BLACKLISTED_PASSPORT_ROWS,
    rules.rule_invalid_contract: rules_sql.INVALID_CONTRACT_ROWS,
    rules.rule_different_cities: rules_sql.DIFFERENT_CITIES_ROWS,
    rules.rule_amount_probing: rules_sql.AMOUNT_PROBING_ROWS,
    rules.fraud_hit_counts: rules_sql.CODED_HIT_COUNTS,
    rules.flag_bad_passport: rules_sql.BAD_PASSPORT_FLAGS,
    rules.flag_expired_contract: rules_sql.EXPIRED_CONTRACT_FLAGS,
    rules.flag_city_change: rules_sql.CITY_CHANGE_FLAGS,
    rules.flag_probing_chain: rules_sql.PROBING_CHAIN_FLAGS,
    rules.rescore_after_delivery: rules_sql.HIT_CHANGES,
    rules.report_lookup_by_passport: rules_sql.PASSPORT_HISTORIES,
    desk.fraud_daily_summary: desk_sql.DAILY_SUMMARY,
    desk.fraud_client_cases: desk_sql.CLIENT_CASES,
    desk.rule_overlap: desk_sql.RULE_OVERLAP,
    desk.riskiest_terminals: desk_sql.RISKIEST_TERMINALS,
    desk.rule_precision_recall: desk_sql.PRECISION_AND_RECALL,
    desk.rule_set_difference: desk_sql.REPORT_DIFFERENCE,
    desk.city_window_sweep: desk_sql.CITY_WINDOW_SWEEP,
    desk.probing_threshold_sweep: desk_sql.PROBING_THRESHOLD_SWEEP,
    desk.cards_to_block: desk_sql.CARDS_TO_BLOCK,
    desk.backdated_blacklist_exposure: desk_sql.BACKDATED_EXPOSURE,
    desk.common_point_of_purchase: desk_sql.COMMON_POINTS_OF_PURCHASE,
    activity.transactions_with_owner: activity_sql.FACTS_WITH_OWNER,
    activity.transactions_with_terminal: activity_sql.FACTS_WITH_TERMINAL,
    activity.previous_operation: activity_sql.PREVIOUS_OPERATIONS,
    activity.operation_bursts: activity_sql.BURSTS,
    activity.card_sessions: activity_sql.SESSIONS,
    activity.decline_runs: activity_sql.DECLINE_RUNS,
    activity.city_change_pairs: activity_sql.CITY_PAIRS,
    activity.daily_turnover_rollup: activity_sql.TURNOVER_ROLLUP,
    quality.terminal_changes_by_day: quality_sql.TERMINAL_CHANGES,
    quality.load_counts_by_day: quality_sql.LOAD_COUNTS,
    quality.orphan_references: quality_sql.ORPHANS,
    quality.rule_blind_spots: quality_sql.BLIND_SPOTS,
    quality.redelivery_conflicts: quality_sql.REDELIVERIES,
    quality.late_arrival_profile: quality_sql.ARRIVAL_PROFILE,
    quality.missing_feed_days: quality_sql.MISSING_DAYS,
    streams.stream_fact_load: warehouse_sql.UNIQUE_FACT_TABLE,
    streams.stream_terminal_history: warehouse_sql.FULL_HISTORY,
    streams.stream_document_alerts: streams_sql.DOCUMENT_ALERTS,
    streams.stream_blacklist_alerts: streams_sql.BLACKLIST_ALERTS,
    streams.stream_city_change_alerts: streams_sql.CITY_ALERTS,
    streams.stream_probing_alerts: streams_sql.PROBING_ALERTS,
    streams.stream_card_bursts: streams_sql.BUSY_PERIODS,
    streams.stream_terminal_decline_rates: streams_sql.DECLINE_RATES,
    streams.stream_fraud_report: rules_sql.REPORTABLE_HITS,
    networks.identity_rings: networks_sql.IDENTITY_RINGS,
    networks.blacklist_link_distance: networks_sql.LINK_DISTANCES,
    networks.card_risk_propagation: networks_sql.PROPAGATED_RISK,
    rules.fraud_report: rules_sql.CODED_REPORT,
    rules.fraud_report_documented: rules_sql.DOCUMENTED_REPORT,
    rules.fraud_report_incremental: rules_sql.INCREMENTAL_REPORT,
}
ALL_QUERIES = [
    query
    for module in (
        ingestion,
        warehouse,
        rules,
        desk,
        activity,
        quality,
        streams,
        networks,
        estimates,
        upkeep,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class")
def results(request, spark):
    """Run a test class's selected queries concurrently, since on tables this small they spend most time waiting."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(timelines, "MIN_SLICE_ROWS", request.cls.slice_rows)
        pool = ThreadPoolExecutor(5)
        yield {
            query: pool.submit(lambda fn: fn(spark, data_dir).toArrow(), query)
            for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


def assert_matches_reference(actual, data_dir: str, query) -> None:
    if "id" in actual.column_names:
        ids = actual["id"].to_pylist()
        assert len(set(ids)) == len(ids) and min(ids, default=1) > 0
        actual = actual.drop_columns("id")
    assert_same_rows(actual, run_sql(data_dir, REFERENCE_SQL[query]))


class TestSampleTables:
    tables, slice_rows = "medium_data", timelines.MIN_SLICE_ROWS

    @pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
    def test_matches_reference_sql(self, query, results, medium_data):
        assert results[query].result().num_rows > 0
        assert_matches_reference(results[query].result(), medium_data, query)


class TestEdgeCaseTablesWithHotKeySlicing:
    tables, slice_rows = "awkward_data", 12

    @pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
    def test_matches_reference_sql(self, query, results, awkward_data):
        assert results[query].result().num_rows > 0
        assert_matches_reference(results[query].result(), awkward_data, query)


class TestEmptyTables:
    tables, slice_rows = "empty_data", timelines.MIN_SLICE_ROWS

    @pytest.mark.parametrize("query", ALL_QUERIES, ids=name_of)
    def test_returns_no_rows_or_zero_counts(self, query, results, empty_data):
        if query in REFERENCE_SQL:
            assert_matches_reference(results[query].result(), empty_data, query)
        else:
            assert results[query].result().num_rows == 0
