from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    at,
    count_rows,
    make_dataframe,
    march,
    make_transaction,
    make_transactions_csv,
    write_files,
)
from tillguard import schemas
from tillguard.plans.loading import STAGING_TABLE_BY_TARGET, quarantine_counts
from tillguard.queries import rules_sql, streams_sql, warehouse_sql
from tillguard.queries.inputs import Extracts
from tillguard.schemas import STG_TRANSACTIONS
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.keyed import ChangeLogTable
from tillguard.streaming import monitors
from tillguard.streaming.inbox import Inbox
from tillguard.streaming.loads import LOADERS, follow_deliveries, watch_drop_folder
from tillguard.streaming.replay import replay
from tillguard.streaming.report import read_live_report
from tillguard.streaming.traffic import DECLINE_RATES, follow_decline_rates


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


def test_all_monitors_match_reference_sql_with_restart_in_every_batch(
    spark, warehouse, inbox, awkward_data, stop_before_commit
):
    extracts = Extracts(spark, awkward_data)
    bank = extracts.reusable_bank()
    active_monitors = [
        partial(monitors.alert_on_documents, owners=bank.holders),
        partial(monitors.alert_on_blacklist, owners=bank.holders),
        partial(monitors.alert_on_city_changes, terminal_history=bank.terminal_history),
        partial(monitors.update_live_report, bank=bank),
        monitors.alert_on_probing,
        monitors.count_bursts,
    ]
    start_query = partial(
        follow_deliveries, warehouse, inbox, list(LOADERS), active_monitors
    )
    failure_points = iter(
        [
            monitors.CITY_ALERTS,
            schemas.FACT_TRANSACTIONS,
            monitors.LIVE_REPORT,
            monitors.BLACKLIST_ALERTS,
        ]
    )

    def fail_and_restart():
        stop_before_commit(next(failure_points))
        with pytest.raises(StreamingQueryException, match="Stop"):
            start_query().awaitTermination()
        return start_query()

    replay(
        inbox,
        {
            STAGING_TABLE_BY_TARGET[table]: extracts.read(
                STAGING_TABLE_BY_TARGET[table]
            )
            for table in LOADERS
        },
        fail_and_restart,
        single_days=3,
    )

    for actual_df, sql in (
        (
            warehouse.read(schemas.FACT_TRANSACTIONS).drop("transaction_day"),
            warehouse_sql.UNIQUE_FACT_TABLE,
        ),
        (warehouse.read(schemas.FACT_BLACKLIST), warehouse_sql.BLACKLIST_FACT_TABLE),
        (warehouse.read(schemas.DIM_TERMINALS), warehouse_sql.FULL_HISTORY),
        (warehouse.read(monitors.DOCUMENT_ALERTS), streams_sql.DOCUMENT_ALERTS),
        (warehouse.read(monitors.BLACKLIST_ALERTS), streams_sql.BLACKLIST_ALERTS),
        (
            ChangeLogTable(warehouse, monitors.CITY_ALERTS).read(),
            streams_sql.CITY_ALERTS,
        ),
        (
            ChangeLogTable(warehouse, monitors.PROBING_ALERTS).read(),
            streams_sql.PROBING_ALERTS,
        ),
        (
            ChangeLogTable(warehouse, monitors.CARD_BURSTS).read(),
            streams_sql.BUSY_PERIODS,
        ),
        (read_live_report(warehouse), rules_sql.REPORTABLE_HITS),
    ):
        assert_same_rows(actual_df.toArrow(), run_sql(awkward_data, sql))
    staging_names = tuple(STAGING_TABLE_BY_TARGET[table].name for table in LOADERS)
    expected_quarantine = run_sql(
        awkward_data,
        f"SELECT * FROM ({warehouse_sql.QUARANTINE_COUNTS}) WHERE table_name IN {staging_names}",
    )
    assert_same_rows(quarantine_counts(warehouse).toArrow(), expected_quarantine)


def test_running_stream_retracts_alert_when_late_row_breaks_probing_chain(
    spark, warehouse, inbox
):
    declines = [
        make_transaction(n, at(1, f"23:5{2 * n}"), result="FAILURE", amount=f"{9 - n}")
        for n in (1, 2, 3)
    ]
    deliveries = [
        (declines, {}),
        ([make_transaction(4, at(2, "00:01"), amount="1")], {"04": 1}),
        ([make_transaction(5, at(1, "23:55"), delivered=march(20))], {}),
    ]
    query = follow_deliveries(
        warehouse, inbox, monitors=[monitors.alert_on_probing], every="0 seconds"
    )
    try:
        for delivery_id, (rows, expected_alerts) in enumerate(deliveries):
            inbox.publish(
                STG_TRANSACTIONS,
                make_dataframe(spark, STG_TRANSACTIONS, rows),
                str(delivery_id),
            )
            query.processAllAvailable()
            query.processAllAvailable()
            assert (
                count_rows(
                    ChangeLogTable(warehouse, monitors.PROBING_ALERTS).read(),
                    "transaction_id",
                )
                == expected_alerts
            )
    finally:
        query.stop()


def test_decline_rates_count_messages_exactly_once_after_restart(
    spark, warehouse, inbox, stop_before_commit
):
    inbox.publish(
        STG_TRANSACTIONS,
        make_dataframe(
            spark, STG_TRANSACTIONS, [make_transaction(1, at(1, "12:00"))] * 3
        ),
        "first",
    )
    follow_decline_rates(warehouse, inbox).awaitTermination()
    late_row = make_transaction(
        None, at(1, "08:00"), result="FAILURE", delivered=march(30)
    )
    inbox.publish(
        STG_TRANSACTIONS, make_dataframe(spark, STG_TRANSACTIONS, [late_row]), "second"
    )
    stop_before_commit(DECLINE_RATES)
    with pytest.raises(StreamingQueryException, match="Stop"):
        follow_decline_rates(warehouse, inbox).awaitTermination()
    follow_decline_rates(warehouse, inbox).awaitTermination()
    assert count_rows(ChangeLogTable(warehouse, DECLINE_RATES).read()) == {
        ("T1", march(1), 4, 1, 0.25, at(1, "12:00")): 1
    }


def test_each_new_file_is_attempted_once(
    spark, tmp_path, warehouse, stop_before_commit
):
    file_batches = [
        {
            "a b/transactions_02032024.txt": make_transactions_csv(
                [make_transaction(1, at(2, "10:00"))]
            ),
            "transactions_03032024.txt": "nonsense",
        },
        {
            "a b/transactions_01032024.txt": make_transactions_csv(
                [make_transaction(2, at(1, "10:00"))]
            ),
            "a b/_late/transactions_01032024.txt": make_transactions_csv(
                [make_transaction(3, at(1, "11:00"))]
            ),
            "transactions_04032024.txt": "",
        },
    ]
    for files in file_batches:
        folder = DropFolder(spark, write_files(tmp_path / "drop", files))
        stop_before_commit(schemas.LOAD_LEDGER)
        with pytest.raises(StreamingQueryException, match="Stop"):
            watch_drop_folder(warehouse, folder).awaitTermination()
        watch_drop_folder(warehouse, folder).awaitTermination()
    assert count_rows(warehouse.read(STG_TRANSACTIONS), "transaction_id") == {
        "01": 1,
        "02": 1,
        "03": 1,
    }
    assert count_rows(
        warehouse.read(schemas.LOAD_LEDGER), "file_name", "processed_flg"
    ) == {
        (path, path.startswith("a b/")): 1 for files in file_batches for path in files
    }


@pytest.mark.parametrize("every", [None, "0 seconds"], ids=["restarted", "running"])
def test_incomplete_file_is_staged_after_upload_completes(
    spark, tmp_path, warehouse, every
):
    incomplete_file, malformed_file, new_file = (
        f"transactions_0{day}032024.txt" for day in (1, 2, 3)
    )
    folder = DropFolder(
        spark,
        write_files(
            tmp_path / "drop", {incomplete_file: "", malformed_file: "nonsense"}
        ),
    )
    query = watch_drop_folder(warehouse, folder, every=every)
    try:
        query.processAllAvailable()
        completed_files = {
            incomplete_file: make_transactions_csv(
                [make_transaction(1, at(1, "10:00"))]
            ),
            "upload": make_transactions_csv([make_transaction(3, at(3, "10:00"))]),
        }
        write_files(tmp_path / "drop", completed_files)
        if every:
            (tmp_path / "drop/upload").rename(tmp_path / "drop" / new_file)
            query.processAllAvailable()
            query.processAllAvailable()
        else:
            query.awaitTermination()
            watch_drop_folder(warehouse, folder).awaitTermination()
    finally:
        query.stop()
    assert count_rows(warehouse.read(STG_TRANSACTIONS), "file_path") == dict.fromkeys(
        [incomplete_file, new_file] if every else [incomplete_file], 1
    )
    assert count_rows(
        warehouse.read(schemas.LOAD_LEDGER).filter("NOT processed_flg"), "file_name"
    ) == {incomplete_file: 1, malformed_file: 1}
