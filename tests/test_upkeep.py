"""Test jobs on a loaded warehouse against reference SQL that fully recomputes the before and after states."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import run_sql
from tests.samples import (
    DOCUMENTED_HITS,
    FAR_FUTURE_DATE,
    HIT_COLUMNS,
    Stop,
    hits_to_counter,
    at,
    count_rows,
    make_boundary_tables,
    make_dataframe,
    march,
    make_transaction,
    write_tables,
)
from tillguard import cli, schemas
from tillguard.analytics.feedback import summarize_queue_feedback
from tillguard.plans import corrections
from tillguard.plans.loading import load_warehouse
from tillguard.plans.presets import DOCUMENTED
from tillguard.plans.reporting import update_report
from tillguard.plans.staging import import_tables, stage_files
from tillguard.queries import rules_sql, upkeep, warehouse_sql
from tillguard.queries.inputs import Extracts, create_temp_warehouse
from tillguard.queries.inputs_sql import UNIQUE_FACTS, VERDICTS
from tillguard.sources.extracts import (
    DATABASE_NAMES,
    EXTRACT_NAMES,
    FEED_ARRIVALS,
    FRAUD_REVIEWS,
)
from tillguard.sources.feeds import FEEDS, TERMINALS

NEXT_RUN = date(2024, 4, 1)
CODED_TABLES = {
    "dwh_dim_clients": warehouse_sql.CLIENT_DIMENSION,
    "dwh_dim_accounts": warehouse_sql.ACCOUNT_DIMENSION,
    "dwh_dim_cards": warehouse_sql.CARD_DIMENSION,
    "dwh_dim_terminals_hist": warehouse_sql.FIRST_SEEN_HISTORY,
    "dwh_fact_transactions": warehouse_sql.FIRST_DELIVERY_FACT_TABLE,
    "dwh_fact_passport_blacklist": warehouse_sql.BLACKLIST_FACT_TABLE,
}
DOCUMENTED_TABLES = {
    "dwh_fact_transactions": (
        "transaction_id, NULL, create_dt",
        warehouse_sql.UNIQUE_FACT_TABLE,
    ),
    "dwh_fact_passport_blacklist": (
        "passport, NULL, effective_from",
        warehouse_sql.BLACKLIST_FACT_TABLE,
    ),
    "dwh_dim_terminals_hist": (
        "terminal_id, NULL, effective_from",
        warehouse_sql.FULL_HISTORY,
    ),
    "rep_fraud": ("transaction_id, rule_code, report_dt", rules_sql.DOCUMENTED_REPORT),
}


def to_tuples(table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_reference_rows(data_dir: str, sql: str) -> Counter:
    return Counter(to_tuples(run_sql(data_dir, sql)))


def read_extract_tables(data_dir: str, specs=EXTRACT_NAMES, suffix: str = "") -> dict:
    return {
        spec: to_tuples(
            pq.read_table(f"{data_dir}/{EXTRACT_NAMES[spec]}{suffix}.parquet")
        )
        for spec in specs
    }


@pytest.fixture(scope="module")
def waiting_rows(spark, medium_data) -> dict:
    """Return the drop folder's rows by staging table. Each row ends with its source file's date and path."""
    warehouse = create_temp_warehouse(spark)
    stage_files(warehouse, Extracts(spark, medium_data).drop_folder())
    return {
        feed.staging: to_tuples(warehouse.read(feed.staging).toArrow())
        for feed in FEEDS
    }


def load(
    spark, warehouse, folder: Path, tables: dict, updated_tables: dict | None = None
) -> Extracts:
    extracts = Extracts(spark, write_tables(folder, tables, updated_tables))
    import_tables(warehouse, extracts, schemas.INPUT_TABLES)
    load_warehouse(warehouse, DOCUMENTED)
    update_report(warehouse, march(3), DOCUMENTED)
    return extracts


def test_nightly_run_row_changes_match_reference_diff(
    spark, medium_data, tmp_path, waiting_rows
):
    tables = read_extract_tables(medium_data) | read_extract_tables(
        medium_data, DATABASE_NAMES, "_later"
    )
    processed_files = {row[1] for row in tables[schemas.LOAD_LEDGER] if row[4]}
    for spec, rows in waiting_rows.items():
        key_length = len(spec.key) - 1
        existing_keys = {row[:key_length] for row in tables[spec]}
        tables[spec] += [
            row
            for row in rows
            if row[-1] not in processed_files and row[:key_length] not in existing_keys
        ]
    after_dir = write_tables(tmp_path, tables)
    snapshots = {
        name: (get_reference_rows(medium_data, sql), get_reference_rows(after_dir, sql))
        for name, sql in CODED_TABLES.items()
    }
    passports_sql = f"SELECT passport FROM ({rules_sql.CODED_REPORT})"
    first_report = get_reference_rows(medium_data, passports_sql)
    second_report = get_reference_rows(after_dir, passports_sql)

    expected = Counter()
    for name, (before, after) in (
        snapshots | {"rep_fraud": (first_report, first_report + second_report)}
    ).items():
        row_counters = after - before, before - after, after
        added, removed, current = (
            Counter(row[0] for row in rows.elements()) for rows in row_counters
        )
        expected.update(
            (name, key, added[key], removed[key], current[key])
            for key in added | removed
        )
    assert (
        len({row[0] for row in expected}) > 5
        and count_rows(upkeep.nightly_run_row_changes(spark, medium_data)) == expected
    )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_source_changes_append_exactly_the_unreported_hits(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    after_dir = write_tables(
        tmp_path,
        read_extract_tables(data_dir)
        | read_extract_tables(data_dir, DATABASE_NAMES, "_later"),
    )
    before = get_reference_rows(data_dir, rules_sql.DOCUMENTED_REPORT)
    reported_keys = {row[:2] for row in before}
    added = Counter(
        (*row, NEXT_RUN)
        for row in get_reference_rows(after_dir, rules_sql.REPORTABLE_HITS)
        if row[:2] not in reported_keys
    )
    report = to_tuples(upkeep.report_after_client_change(spark, data_dir).toArrow())
    assert added and Counter(row[1:] for row in report) == before + added
    assert len({row[0] for row in report}) == len(report)


def test_late_workbooks_backfill_terminal_history(
    spark, medium_data, tmp_path, waiting_rows
):
    tables = read_extract_tables(medium_data)
    spec = TERMINALS.staging
    arrival_times = {path: arrived_at for path, _, arrived_at in tables[FEED_ARRIVALS]}
    rows = waiting_rows[spec]
    on_time_rows = [
        row
        for row in rows
        if arrival_times[row[-1]]
        <= datetime.combine(row[-2] + timedelta(days=1), time(1))
    ]
    folders = (
        write_tables(tmp_path / str(len(batch)), {spec: tables[spec] + batch})
        for batch in (on_time_rows, rows)
    )
    before, after = (
        {
            (row[0], row[4]): row
            for row in get_reference_rows(folder, warehouse_sql.FULL_HISTORY)
        }
        for folder in folders
    )

    def classify_change(key: tuple) -> str:
        if key in before and key in after:
            return "kept" if before[key] == after[key] else "changed"
        return "added" if key in after else "removed"

    expected = Counter(
        (*row, classify_change(key)) for key, row in (before | after).items()
    )
    assert (
        len({row[-1] for row in expected}) > 2
        and count_rows(upkeep.late_terminal_workbook(spark, medium_data)) == expected
    )


@pytest.mark.parametrize(
    "tables, day", [("medium_data", 20), ("awkward_data", 17), ("awkward_data", 30)]
)
def test_back_out_matches_full_rebuild_without_delivery(
    spark, request, tmp_path, tables, day
):
    data_dir = request.getfixturevalue(tables)
    filtered_tables = read_extract_tables(data_dir)
    filtered_tables |= {
        feed.staging: [
            row for row in filtered_tables[feed.staging] if row[-1] != march(day)
        ]
        for feed in FEEDS
    }
    after_dir = write_tables(tmp_path, filtered_tables)
    expected = Counter()
    for name, (projection, sql) in DOCUMENTED_TABLES.items():
        before, after = (
            get_reference_rows(folder, f"SELECT {projection}, * FROM ({sql})")
            for folder in (data_dir, after_dir)
        )
        for change_type, rows in (
            ("removed", before - after),
            ("added", after - before),
        ):
            expected.update((name, *row[:3], change_type) for row in rows.elements())
    assert (
        expected
        and count_rows(upkeep.back_out_delivery(spark, data_dir, march(day)))
        == expected
    )


def test_back_out_recovers_from_failures_preserves_ids_and_is_idempotent(
    spark, warehouse, tmp_path, stop_before_commit
):
    tables = make_boundary_tables()
    tables[schemas.STG_TRANSACTIONS].append(
        make_transaction(6, at(2, "00:00"), "K4", delivered=march(3))
    )
    load(spark, warehouse, tmp_path / "source", tables)
    before = count_rows(warehouse.read(schemas.FRAUD_REPORT))
    for table in (
        schemas.STG_BLACKLIST,
        schemas.FACT_TRANSACTIONS,
        schemas.UNREPORTABLE_HITS,
    ):
        stop_before_commit(table)
        with pytest.raises(Stop):
            corrections.back_out_delivery(warehouse, march(2))
    assert corrections.back_out_delivery(warehouse, march(2)) == {
        "removed": 3,
        "added": 0,
    }
    assert corrections.back_out_delivery(warehouse, march(2)) == {
        "removed": 0,
        "added": 0,
    }

    assert not any(load_warehouse(warehouse, DOCUMENTED).values())
    assert set(count_rows(warehouse.read(schemas.FRAUD_REPORT))) == {
        row for row in before if row[2] not in ("02", "04", "19")
    }
    assert count_rows(warehouse.read(schemas.FACT_TRANSACTIONS), "create_dt") == {
        march(1): 24,
        march(3): 1,
    }
    assert count_rows(
        warehouse.read(schemas.STG_TRANSACTIONS.quarantine), "reason"
    ) == {corrections.BACKED_OUT: 6}


def test_source_changes_are_reported_exactly_once_after_restart(
    spark, warehouse, tmp_path, stop_before_commit
):
    tables = make_boundary_tables()
    expiry_overrides = {"A2": date(2024, 2, 1), "A4": FAR_FUTURE_DATE}
    accounts = [
        (account, expiry_overrides.get(account, expiry), holder)
        for account, expiry, holder in tables[schemas.STG_ACCOUNTS]
    ]
    source = load(
        spark, warehouse, tmp_path / "source", tables, {schemas.STG_ACCOUNTS: accounts}
    ).later_source()
    stop_before_commit(schemas.FRAUD_REPORT)
    with pytest.raises(Stop):
        corrections.apply_source_changes(warehouse, source, march(4))
    assert [
        corrections.apply_source_changes(warehouse, source, march(4))["total"]
        for _ in range(2)
    ] == [2, 0]
    assert count_rows(
        warehouse.read(schemas.FRAUD_REPORT), *HIT_COLUMNS
    ) == hits_to_counter(DOCUMENTED_HITS) + hits_to_counter({"contract": [1, 2]})


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_review_queue_contains_top_scoring_unflagged_transactions_per_run(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    queue_rows = (
        upkeep.analyst_review_queue(spark, data_dir).orderBy("queue_rank").collect()
    )
    fraud_labels = {}
    for day in map(march, (27, 28, 29)):
        flagged_sql = rules_sql.restrict_to_delivered_by(
            str(day), rules_sql.DOCUMENTED_HITS
        )
        sql = f"""SELECT transaction_id, is_fraud FROM ({UNIQUE_FACTS}) ANTI JOIN ({flagged_sql}) USING (transaction_id)
                  LEFT JOIN ({VERDICTS}) USING (transaction_id) WHERE file_date = '{day}'"""
        candidates, daily_queue = dict(get_reference_rows(data_dir, sql).keys()), [
            row for row in queue_rows if row.run_date == day
        ]
        assert [row.queue_rank for row in daily_queue] == list(
            range(1, -(-len(candidates) // 50) + 1)
        )
        assert daily_queue == sorted(
            daily_queue, key=lambda row: (-row.fraud_score, row.transaction_id)
        )
        assert all(
            row.transaction_id in candidates and 0 <= row.fraud_score <= 1
            for row in daily_queue
        )
        fraud_labels |= candidates
    if tables == "medium_data":
        queued_counts = Counter(fraud_labels[row.transaction_id] for row in queue_rows)
        overall_counts = Counter(fraud_labels.values())
        assert queued_counts[True] / (
            queued_counts[True] + queued_counts[False]
        ) > 3 * overall_counts[True] / (overall_counts[True] + overall_counts[False])


def test_feedback_counts_queued_transactions_once_and_compares_with_rest_of_delivery(
    spark,
):
    # "g" was backed out after it had been queued.
    queue_rows = [
        (march(1), 1, "a", 0.9),
        (march(1), 2, "b", 0.8),
        (march(1), 3, "g", 0.7),
        (march(2), 1, "e", 0.6),
    ]
    fact_rows = zip("abcdef", map(march, (1, 1, 1, 1, 2, 3)))
    facts = spark.createDataFrame(
        list(fact_rows), "transaction_id string, create_dt date"
    )
    fraud_labels = zip(
        [*"aaabcdef", None], [True, True, False, False, False, None, None, True, True]
    )
    reviews_df = make_dataframe(
        spark,
        FRAUD_REVIEWS,
        [(key, march(9), is_fraud) for key, is_fraud in fraud_labels],
    )
    queue_df = spark.createDataFrame(queue_rows, schemas.REVIEW_QUEUE.ddl)
    assert count_rows(summarize_queue_feedback(queue_df, facts, reviews_df)) == {
        (march(1), 3, 2, 1, 1, 0, 0.5, 0.0): 1,
        (march(2), 1, 0, 0, 0, 0, None, None): 1,
    }
    assert summarize_queue_feedback(queue_df.limit(0), facts, reviews_df).isEmpty()


def test_cli_scores_with_saved_model_once_per_run_date(
    spark, warehouse, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    reviews = [(f"{n:02d}", march(1), n > 19) for n in range(31)]
    load(
        spark,
        warehouse,
        tmp_path / "source",
        make_boundary_tables() | {FRAUD_REVIEWS: reviews},
    )

    def run_cli(*args: str) -> dict:
        common_args = [
            "--warehouse",
            warehouse.location,
            "--model",
            str(tmp_path / "model"),
            "--run-date",
            "2024-03-02",
        ]
        assert cli.main([*args, *common_args]) == 0
        return json.loads(capsys.readouterr().out)

    run_cli("train", "--reviews", str(tmp_path / "source/fraud_reviews.parquet"))
    assert [run_cli("review", "--top", "100") for _ in range(2)] == [
        {"queued": 2},
        {"queued": 0},
    ]
    assert count_rows(warehouse.read(schemas.REVIEW_QUEUE), "transaction_id") == {
        "07": 1,
        "18": 1,
    }
