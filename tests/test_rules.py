from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from tests.samples import (
    CODED_HITS,
    DOCUMENTED_HITS,
    HIT_COLUMNS,
    Stop,
    hits_to_counter,
    at,
    count_rows,
    make_boundary_tables,
    make_client,
    make_dataframe,
    march,
    make_transaction,
    make_terminal,
    write_tables,
)
from tillguard import schemas
from tillguard.operators import keys
from tillguard.plans.loading import load_warehouse
from tillguard.plans.presets import CODED, DOCUMENTED
from tillguard.plans.reporting import (
    CURRENT_HITS,
    extend_report,
    rescore,
    update_report,
    write_report,
)
from tillguard.queries.inputs import Extracts
from tillguard.rules import coded, documented
from tillguard.rules.bank import Bank
from tillguard.rules.definitions import DEFAULT_SETTINGS, RuleSettings
from tillguard.schemas import FRAUD_REPORT
from tillguard.sources.keyed import ChangeLogTable
from tillguard.sources.tables import WHOLE_TABLE, Write


@pytest.fixture
def extracts(spark, tmp_path):
    """Return a factory that builds Extracts from the boundary tables plus optional extra rows per table."""

    def make_extracts(extra_rows=None) -> Extracts:
        tables = {
            spec: rows + (extra_rows or {}).get(spec, [])
            for spec, rows in make_boundary_tables().items()
        }
        return Extracts(spark, write_tables(tmp_path / "extracts", tables))

    return make_extracts


def test_documented_rules_on_boundary_values(extracts):
    assert count_rows(
        documented.report_rows(extracts().bank()), *HIT_COLUMNS
    ) == hits_to_counter(DOCUMENTED_HITS)


def test_coded_rules_on_boundary_values(extracts):
    timestamps_by_id = {
        row[0]: row[1] for row in make_boundary_tables()[schemas.STG_TRANSACTIONS]
    }
    expected = Counter(
        (code, timestamps_by_id[txn_id])
        for code, txn_id in hits_to_counter(CODED_HITS).elements()
    )
    assert (
        count_rows(coded.report_rows(extracts().bank(CODED)), "rule_code", "event_dt")
        == expected
    )


def test_thresholds_are_configurable(extracts):
    settings = RuleSettings(
        city_window=timedelta(minutes=30),
        probing_window=timedelta(minutes=21),
        chain_length=2,
    )
    expected = DOCUMENTED_HITS | {"city": [14, 19], "probing": [21, 23, 29]}
    assert count_rows(
        documented.report_rows(extracts().bank(), settings), *HIT_COLUMNS
    ) == hits_to_counter(expected)
    with pytest.raises(ValueError):
        RuleSettings(chain_length=1)


def test_coded_report_writes_hits_once_per_report_date(extracts, warehouse):
    bank = extracts(
        {
            schemas.STG_TRANSACTIONS: [
                make_transaction(31, None, "K6", delivered=march(1))
            ]
        }
    ).bank(CODED)
    for day in (3, 3, 4):
        counts = write_report(warehouse, bank, march(day), CODED)
    report_df = warehouse.read(FRAUD_REPORT)
    assert counts == {
        "passport": 1,
        "contract": 3,
        "city": 5,
        "probing": 2,
        "total": 11,
    }
    assert (
        count_rows(report_df, "report_dt") == {march(3): 11, march(4): 11}
        and len(count_rows(report_df, "id")) == 22
    )
    assert count_rows(
        warehouse.read(schemas.UNREPORTABLE_HITS), "rule_code", "reason"
    ) == {("contract", "no_time"): 2}


def test_documented_report_deduplicates_hits_and_quarantines_missing_passports(
    extracts, warehouse
):
    missing_passport_rows = {
        schemas.STG_CLIENTS: [make_client("C9", None)],
        schemas.STG_ACCOUNTS: [("A9", None, "C9")],
        schemas.STG_CARDS: [("K9", "A9")],
        schemas.STG_TRANSACTIONS: [make_transaction(31, at(1, "08:00"), "K9")],
    }
    bank = extracts(missing_passport_rows).bank()
    assert [
        write_report(warehouse, bank, march(day), DOCUMENTED)["total"] for day in (3, 4)
    ] == [9, 0]
    assert count_rows(warehouse.read(FRAUD_REPORT), *HIT_COLUMNS) == hits_to_counter(
        DOCUMENTED_HITS
    )
    assert count_rows(
        warehouse.read(schemas.UNREPORTABLE_HITS), *HIT_COLUMNS, "reason"
    ) == {("contract", "31", "no_passport"): 1}


# Late-arriving data on March 5: a transaction that breaks a probing chain, one that completes a city-change pair across
# midnight, a backdated blacklist entry, and a snapshot that relocates the terminal of a future-dated transaction.
LATE_DELIVERY = {
    schemas.STG_TRANSACTIONS: [
        make_transaction(
            31, at(1, "18:07"), "K16", amount="999,00", delivered=march(5)
        ),
        make_transaction(32, at(1, "23:30"), "K3", "T2", delivered=march(5)),
        make_transaction(33, at(6, "10:00"), "K13", "T1", delivered=march(3)),
        make_transaction(34, at(6, "10:05"), "K13", "T9", delivered=march(3)),
    ],
    schemas.STG_BLACKLIST: [("P5", march(1), march(5))],
    schemas.STG_TERMINAL_SNAPSHOTS: [
        make_terminal("T1", "North", 5),
        make_terminal("T9", "West", 5),
    ],
}
LATE_HITS = hits_to_counter({"city": [3, 4, 34], "passport": [8]})


def test_rescore_adds_and_withdraws_historical_hits(extracts, warehouse):
    bank = extracts(LATE_DELIVERY).bank()
    assert count_rows(
        rescore(warehouse, bank, march(3)), *HIT_COLUMNS
    ) == hits_to_counter(DOCUMENTED_HITS)
    changes_df = rescore(warehouse, bank, march(5))
    assert count_rows(changes_df.filter("NOT withdrawn"), *HIT_COLUMNS) == LATE_HITS
    assert count_rows(changes_df.filter("withdrawn"), *HIT_COLUMNS) == hits_to_counter(
        {"probing": [29]}
    )
    assert rescore(warehouse, bank, march(5)).isEmpty()
    assert count_rows(
        ChangeLogTable(warehouse, CURRENT_HITS).read(), *HIT_COLUMNS
    ) == count_rows(documented.report_rows(bank), *HIT_COLUMNS)
    with pytest.raises(ValueError):
        rescore(warehouse, bank, march(4))


def test_extend_report_keeps_withdrawn_hits_and_recovers_from_interruption(
    extracts, warehouse, stop_before_commit
):
    bank = extracts(LATE_DELIVERY).bank()
    extend_report(warehouse, bank, march(3))
    stop_before_commit(FRAUD_REPORT)
    with pytest.raises(Stop):
        extend_report(warehouse, bank, march(5))
    assert [
        extend_report(warehouse, bank, march(day))["total"] for day in (5, 5, 3)
    ] == [4, 0, 0]
    first_df, second_df = (
        warehouse.read(FRAUD_REPORT).filter(f"day(report_dt) = {day}") for day in (3, 5)
    )
    assert (
        count_rows(first_df, *HIT_COLUMNS),
        count_rows(second_df, *HIT_COLUMNS),
    ) == (hits_to_counter(DOCUMENTED_HITS), LATE_HITS)
    assert 0 < min(count_rows(first_df, "id")) and max(
        count_rows(first_df, "id")
    ) < min(count_rows(second_df, "id"))


def test_incremental_report_update_finds_all_hits_of_full_run(spark, warehouse):
    def run_nightly_batch(
        day: int, staged_rows: dict, settings: RuleSettings = DEFAULT_SETTINGS
    ) -> Counter:
        warehouse.write(
            *(
                Write(spec, make_dataframe(spark, spec, rows), labels.get(spec))
                for spec, rows in staged_rows.items()
            )
        )
        load_warehouse(warehouse, DOCUMENTED)
        update_report(warehouse, march(day), DOCUMENTED, settings)
        assert (
            write_report(
                warehouse, Bank.stored(warehouse), march(day), DOCUMENTED, settings
            )["total"]
            == 0
        )
        return count_rows(
            warehouse.read(FRAUD_REPORT).filter(f"day(report_dt) = {day}"), *HIT_COLUMNS
        )

    tables = make_boundary_tables()
    labels = {schemas.STG_CLIENTS: WHOLE_TABLE}
    clients = tables[schemas.STG_CLIENTS]
    initial_hits = run_nightly_batch(
        3, tables | {schemas.STG_CLIENTS: [*clients[:4], make_client("C5", None)]}
    )
    assert initial_hits == hits_to_counter(DOCUMENTED_HITS | {"contract": [6]})

    # Fill in one client's passport, backdate another's expiry, and add a late-arriving row to a past snapshot.
    changes = {
        schemas.STG_CLIENTS: [
            *clients[:3],
            make_client("VIP-4", "P4", valid_to=march(1)),
            clients[4],
        ],
        schemas.STG_TERMINAL_SNAPSHOTS: [
            make_terminal("T2", "East", 1),
            make_terminal("T1", "East", 2),
        ],
    }
    assert run_nightly_batch(4, changes) == hits_to_counter(
        {"contract": [8], "passport": [6, 7], "city": [2, 4, 6]}
    )
    assert run_nightly_batch(5, LATE_DELIVERY) == LATE_HITS - hits_to_counter(
        {"city": [4]}
    )
    assert run_nightly_batch(6, {}, RuleSettings(chain_length=2)) == hits_to_counter(
        {"probing": [21]}
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(keys, "REPEAT_CHUNK", 3)
    df = spark.range(1, 9).selectExpr("id", "id AS times")
    assert count_rows(keys.repeat_rows(df, "times"), "id") == {
        n: n for n in range(1, 9)
    }
