from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    Stop,
    at,
    count_rows,
    make_dataframe,
    march,
    make_transaction,
    make_terminal,
    write_tables,
)
from tillguard import schemas
from tillguard.errors import DataQualityError, PresetMismatchError, StaleSnapshotError
from tillguard.operators.dimensions import CARDS
from tillguard.plans import loading
from tillguard.plans.presets import DOCUMENTED
from tillguard.queries import warehouse_sql
from tillguard.schemas import (
    DIM_TERMINALS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    OPEN_END,
    STG_TERMINAL_SNAPSHOTS,
    STG_TRANSACTIONS,
)
from tillguard.sources.extracts import ParquetSource
from tillguard.sources.tables import Batch

VERSION_COLUMNS = (
    "terminal_id",
    "terminal_city",
    "effective_from",
    "effective_to",
    "deleted_flg",
)
INCREMENTAL_LOADS = {
    "unique facts": (
        FACT_TRANSACTIONS,
        loading.load_transactions,
        warehouse_sql.UNIQUE_FACT_TABLE,
    ),
    "first deliveries": (
        FACT_TRANSACTIONS,
        partial(loading.load_transactions, unique=False),
        warehouse_sql.FIRST_DELIVERY_FACT_TABLE,
    ),
    "blacklist": (
        FACT_BLACKLIST,
        loading.load_blacklist,
        warehouse_sql.BLACKLIST_FACT_TABLE,
    ),
    "first seen": (
        DIM_TERMINALS,
        loading.add_new_terminals,
        warehouse_sql.FIRST_SEEN_HISTORY,
    ),
    "versions": (
        DIM_TERMINALS,
        loading.merge_terminal_snapshots,
        warehouse_sql.FULL_HISTORY,
    ),
}


def snapshots(spark, *rows) -> Batch:
    return Batch(make_dataframe(spark, STG_TERMINAL_SNAPSHOTS, rows), str(rows[0][-1]))


@pytest.mark.parametrize(
    "table, load, sql", INCREMENTAL_LOADS.values(), ids=INCREMENTAL_LOADS
)
def test_incremental_load_with_replayed_batch_matches_full_load(
    spark, warehouse, awkward_data, table, load, sql
):
    staging_table = loading.STAGING_TABLE_BY_TARGET[table]
    staged_df = ParquetSource(spark, awkward_data).read(staging_table)
    for start_day, end_day in ((1, 16), (17, 26), (27, 27), (27, 27), (28, 31)):
        load(
            warehouse,
            Batch(
                staged_df.filter(
                    F.col("file_date").between(march(start_day), march(end_day))
                ),
                f"from-{start_day}",
            ),
        )
    assert_same_rows(
        warehouse.read(table).drop("transaction_day").toArrow(),
        run_sql(awkward_data, sql),
    )
    null_key_count = staged_df.filter(F.isnull(staging_table.names[0])).count()
    assert (
        count_rows(warehouse.read(staging_table.quarantine), "reason")["null_key"]
        == null_key_count
    )


def test_dimension_refresh_overwrites_rows_and_quarantines_null_and_conflicting_keys(
    spark, warehouse
):
    def refresh_cards(target, rows) -> int:
        return loading.refresh_dimension(
            target, Batch(make_dataframe(spark, CARDS.staged, rows), "cards"), CARDS
        )

    overlong_key = "9" * 51
    rows = [
        ("same", "A"),
        ("same", "A"),
        ("audit", "A", march(1)),
        ("audit", "A"),
        (None, "A"),
        (overlong_key, None),
        ("я" * 50, "B"),
    ]
    refresh_cards(warehouse, [("gone", "A"), (None, "Z"), ("8" * 51, "A")])
    assert refresh_cards(warehouse, rows) == 3
    assert count_rows(warehouse.read(CARDS.stored), "card_num") == {
        "same": 1,
        overlong_key: 1,
        "я" * 50: 1,
    }
    assert count_rows(
        warehouse.read(CARDS.staged.quarantine), "card_num", "reason"
    ) == {("audit", "repeated_key"): 2, (None, "null_key"): 1}
    assert count_rows(warehouse.read(CARDS.staged.overlong)) == {
        (overlong_key, "card_num", overlong_key): 1
    }

    with pytest.raises(DataQualityError):
        refresh_cards(replace(warehouse, strict=True), [("new", "A"), (None, "A")])
    assert warehouse.read(CARDS.stored).count() == 3


def test_duplicate_facts_are_quarantined_only_when_conflicting(spark, warehouse):
    original = make_transaction(1, at(1, "10:00"), terminal=None)
    other = make_transaction(2, at(1, "11:00"))
    first_batch = [
        original,
        original,
        make_transaction(1, at(1, "10:00"), amount="11,00"),
        other,
        make_transaction(None, at(1, "12:00")),
    ]
    second_batch = [
        (*original[:7], march(2)),
        make_transaction(2, at(2, "11:00"), amount="12,00"),
        make_transaction(3, at(2, "09:00")),
    ]
    inserted_counts = [
        loading.load_transactions(
            warehouse,
            Batch(make_dataframe(spark, STG_TRANSACTIONS, rows), str(len(rows))),
        )
        for rows in (first_batch, second_batch)
    ]
    assert inserted_counts == [2, 1]
    assert count_rows(
        warehouse.read(STG_TRANSACTIONS.quarantine),
        "transaction_id",
        "amount",
        "reason",
    ) == {
        ("01", "11,00", "conflicting_repeat"): 1,
        ("02", "12,00", "conflicting_repeat"): 1,
        (None, "10,00", "null_key"): 1,
    }


def test_quarantine_accumulates_across_batches_and_is_idempotent_on_replay(
    spark, warehouse, tmp_path
):
    for day in (1, 2, 2):
        tables = {
            STG_TRANSACTIONS: [
                make_transaction(None, at(day, "10:00")),
                make_transaction(day, at(day, "11:00")),
            ]
        }
        loading.load_warehouse(
            warehouse,
            DOCUMENTED,
            ParquetSource(spark, write_tables(tmp_path / str(day), tables)),
        )
    assert count_rows(warehouse.read(STG_TRANSACTIONS.quarantine), "file_date") == {
        march(1): 1,
        march(2): 1,
    }


def test_terminal_history_is_independent_of_snapshot_order_and_batching(
    spark, warehouse, awkward_data
):
    snapshots_df = ParquetSource(spark, awkward_data).read(STG_TERMINAL_SNAPSHOTS)
    is_late_day = F.dayofmonth("file_date").isin(10, 19, 27)
    is_late_branch = F.expr("(terminal_id < 'T4') IS TRUE")
    for batch_id, predicate in enumerate(
        [~is_late_day & ~is_late_branch, is_late_day, is_late_branch, is_late_branch]
    ):
        loading.amend_terminal_history(
            warehouse, Batch(snapshots_df.filter(predicate), str(batch_id))
        )
    assert_same_rows(
        warehouse.read(DIM_TERMINALS).toArrow(),
        run_sql(awkward_data, warehouse_sql.FULL_HISTORY),
    )


def test_fact_load_rejects_change_of_deduplication_mode(spark, warehouse):
    batch = Batch(
        make_dataframe(
            spark, STG_TRANSACTIONS, [make_transaction(1, at(1, "10:00"))] * 2
        ),
        "first",
    )
    assert loading.load_transactions(warehouse, batch, unique=False) == 2
    with pytest.raises(PresetMismatchError):
        loading.load_transactions(warehouse, batch, unique=True)


def test_terminal_history_records_updates_deletions_and_reactivations(spark, warehouse):
    rows = [
        make_terminal("A", city, day)
        for day, city in ((1, "X"), (2, "X"), (2, "Y"), (2, "X"), (5, None), (9, "X"))
    ]
    loading.rebuild_terminal_history(
        warehouse,
        snapshots(
            spark, *rows, make_terminal(None, "X", 7), make_terminal(None, "X", 8)
        ),
    )
    assert set(count_rows(warehouse.read(DIM_TERMINALS), *VERSION_COLUMNS)) == {
        ("A", "X", march(1), march(5), False),
        ("A", None, march(5), march(7), False),
        ("A", None, march(7), march(9), True),
        ("A", "X", march(9), OPEN_END, False),
    }
    assert count_rows(
        warehouse.read(STG_TERMINAL_SNAPSHOTS.quarantine), "terminal_city", "reason"
    ) == {
        ("X", "repeated_key"): 1,
        ("Y", "repeated_key"): 1,
        ("X", "null_key"): 2,
    }


def test_stale_snapshot_is_rejected_even_if_newer_snapshot_had_no_changes(
    spark, warehouse
):
    for day in (1, 3):
        loading.merge_terminal_snapshots(
            warehouse, snapshots(spark, make_terminal("A", "X", day))
        )
    with pytest.raises(StaleSnapshotError):
        loading.merge_terminal_snapshots(
            warehouse, snapshots(spark, make_terminal("A", "Y", 2))
        )
    assert count_rows(warehouse.read(DIM_TERMINALS), *VERSION_COLUMNS) == {
        ("A", "X", march(1), OPEN_END, False): 1
    }


def test_late_arriving_branch_snapshot_reverts_inferred_deletions(spark, warehouse):
    for rows in (
        [
            make_terminal("A", "X", 1),
            make_terminal("B", "Y", 1),
            make_terminal("A", "X", 2),
        ],
        [make_terminal("B", "Y", 2)],
    ):
        warehouse.append(
            STG_TERMINAL_SNAPSHOTS, make_dataframe(spark, STG_TERMINAL_SNAPSHOTS, rows)
        )
        loading.load_warehouse(warehouse, DOCUMENTED)
    assert count_rows(
        warehouse.read(DIM_TERMINALS), "effective_from", "effective_to"
    ) == {(march(1), OPEN_END): 2}


def test_facts_are_not_loaded_if_dimension_load_fails(
    spark, warehouse, small_data, stop_before_commit
):
    stop_before_commit(schemas.DIM_ACCOUNTS)
    with pytest.raises(Stop):
        loading.load_warehouse(warehouse, DOCUMENTED, ParquetSource(spark, small_data))
    assert (
        warehouse.read(FACT_TRANSACTIONS).isEmpty()
        and warehouse.read(FACT_BLACKLIST).isEmpty()
    )


def test_strict_constraint_check_raises_and_persists_violations(
    spark, warehouse, awkward_data
):
    with pytest.raises(DataQualityError):
        loading.check_constraints(
            replace(warehouse, strict=True), ParquetSource(spark, awkward_data)
        )
    records = count_rows(
        warehouse.read(schemas.VIOLATIONS).filter("violation = 'bad_amount'"), "record"
    )
    assert any('"amount":"NA"' in record for record in records)
