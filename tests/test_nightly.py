from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    DOCUMENTED_HITS,
    HIT_COLUMNS,
    TERMINAL_HEADER,
    Stop,
    hits_to_counter,
    count_rows,
    make_boundary_tables,
    march,
    make_transactions_csv,
    make_workbook,
    write_files,
    write_tables,
)
from tillguard import cli, schemas
from tillguard.plans.nightly import run_nightly
from tillguard.plans.presets import CODED, DOCUMENTED
from tillguard.plans.staging import stage_files
from tillguard.queries import ingestion, rules_sql
from tillguard.queries.inputs import Extracts
from tillguard.sources.extracts import EXTRACT_NAMES, ParquetSource
from tillguard.sources.feeds import FEEDS, TERMINALS


def make_daily_files(day: date) -> dict[str, bytes | str]:
    """Build one day's transaction, terminal and blacklist feed files from the boundary tables."""
    transactions, terminals, blacklist_entries = (
        [row for row in make_boundary_tables()[feed.staging] if row[-1] == day]
        for feed in FEEDS
    )
    return {
        f"branch/transactions_{day:%d%m%Y}.txt": make_transactions_csv(transactions),
        f"branch/terminals_{day:%d%m%Y}.xlsx": make_workbook(
            [TERMINAL_HEADER, *(row[:4] for row in terminals)]
        ),
        f"branch/passport_blacklist_{day:%d%m%Y}.xlsx": make_workbook(
            [
                ["passport", "date"],
                *((row[0], str(row[1])) for row in blacklist_entries),
            ]
        ),
    }


@pytest.fixture
def source(spark, tmp_path) -> ParquetSource:
    return ParquetSource(
        spark, write_tables(tmp_path / "source", make_boundary_tables())
    )


def test_consecutive_nightly_runs_report_each_hit_once(
    spark, tmp_path, source, warehouse
):
    summaries = [
        run_nightly(
            spark,
            write_files(tmp_path / "drop", make_daily_files(march(day))),
            warehouse.location,
            march(day),
            source,
        )
        for day in (1, 2, 3)
    ]
    assert [summary.staging.loaded_files for summary in summaries] == [3, 3, 3]
    assert [summary.rows_written["dwh_fact_transactions"] for summary in summaries] == [
        24,
        6,
        0,
    ]
    assert [summary.hits["total"] for summary in summaries] == [5, 4, 0]
    assert count_rows(
        warehouse.read(schemas.FRAUD_REPORT), *HIT_COLUMNS
    ) == hits_to_counter(DOCUMENTED_HITS)
    assert warehouse.read(schemas.DIM_TERMINALS).count() == 8


@pytest.mark.parametrize(
    "preset, versions, hits",
    [(CODED, 5, 11), (DOCUMENTED, 8, 9)],
    ids=["coded", "documented"],
)
def test_nightly_run_recovers_idempotently_from_failure_at_each_step(
    spark, tmp_path, source, warehouse, stop_before_commit, preset, versions, hits
):
    drop_folder = write_files(
        tmp_path / "drop",
        make_daily_files(march(1))
        | make_daily_files(march(2))
        | make_daily_files(march(3)),
    )
    expected_counts = {
        schemas.LOAD_LEDGER: 9,
        schemas.DIM_TERMINALS: versions,
        schemas.FACT_TRANSACTIONS: 30,
        schemas.FRAUD_REPORT: hits,
    }
    for table in expected_counts:
        stop_before_commit(table)
        with pytest.raises(Stop):
            run_nightly(
                spark, drop_folder, warehouse.location, march(3), source, preset
            )
        assert warehouse.read(schemas.FRAUD_REPORT).isEmpty()
    for _ in range(2):
        run_nightly(spark, drop_folder, warehouse.location, march(3), source, preset)
    expected_counts |= {
        schemas.STG_TRANSACTIONS: 30,
        schemas.FACT_BLACKLIST: 1,
        schemas.STG_TERMINALS: 5,
    }
    assert {
        table: warehouse.read(table).count() for table in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    "query, sql, whole_snapshots",
    [
        (ingestion.daily_run, rules_sql.CODED_REPORT, False),
        (ingestion.daily_run_documented, rules_sql.DOCUMENTED_REPORT, True),
    ],
    ids=["coded", "documented"],
)
def test_nightly_report_matches_sql_over_extracts_and_newly_staged_rows(
    spark, tmp_path, medium_data, warehouse, query, sql, whole_snapshots
):
    extracts = Extracts(spark, medium_data)
    is_unprocessed = ~F.col("file_path").isin(
        list(
            count_rows(
                extracts.read(schemas.LOAD_LEDGER).filter("processed_flg"), "file_name"
            )
        )
    )
    outcomes_df = stage_files(warehouse, extracts.drop_folder()).outcomes.filter(
        is_unprocessed
    )
    incomplete_dates = (
        count_rows(outcomes_df.filter("feed = 'terminals' AND NOT loaded"), "file_date")
        if whole_snapshots
        else Counter()
    )
    tables = {spec: extracts.read(spec).collect() for spec in EXTRACT_NAMES}
    for feed in FEEDS:
        new_rows = warehouse.read(feed.staging).filter(is_unprocessed).collect()
        tables[feed.staging] += [
            row
            for row in new_rows
            if feed is not TERMINALS or row.file_date not in incomplete_dates
        ]

    expected = run_sql(
        write_tables(tmp_path / "enlarged", tables),
        f"SELECT * REPLACE (DATE '2024-04-01' AS report_dt) FROM ({sql})",
    )
    assert_same_rows(query(spark, medium_data).drop("id").toArrow(), expected)


def test_cli_runs_pipeline_steps_and_reports_failed_files(
    spark, tmp_path, source, warehouse, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    drop_folder = write_files(
        tmp_path / "drop",
        make_daily_files(march(1)) | {"transactions_09032024.txt": ""},
    )
    input_args = ["--drop-folder", drop_folder, "--source", source.folder]

    def run_cli(*args: str) -> tuple[int, dict]:
        exit_code = cli.main([*args, "--warehouse", warehouse.location])
        return exit_code, json.loads(capsys.readouterr().out or "{}")

    assert run_cli("nightly", *input_args, "--strict") == (cli.EXIT_ABORTED, {})
    assert run_cli("stage", *input_args) == (
        cli.EXIT_FILES_FAILED,
        {"loaded_files": 3, "failed_files": 1},
    )
    assert run_cli("check") == (0, {"violations": 0})
    assert run_cli("load")[1]["rows_written"]["dwh_fact_transactions"] == 24
    assert (
        run_cli("report", "--run-date", "2024-03-01", "--chain-length", "2")[1]["hits"][
            "probing"
        ]
        == 2
    )
