"""Tests for staging files from the drop folder. The malformed files here are synthetic."""

from __future__ import annotations

import csv
import html
import io
import re
from collections import Counter, defaultdict
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from tests.samples import (
    TRANSACTION_HEADER,
    TERMINAL_HEADER,
    Stop,
    at,
    count_rows,
    march,
    make_transaction,
    make_raw_workbook,
    make_transactions_csv,
    make_workbook,
    write_files,
)
from tillguard import schemas
from tillguard.errors import DataQualityError
from tillguard.plans.loading import load_warehouse
from tillguard.plans.presets import DOCUMENTED
from tillguard.plans.staging import stage_files, staged_workbook_rows
from tillguard.queries import ingestion, streams
from tillguard.session import with_setting
from tillguard.sources import file_tasks
from tillguard.sources.drop_folder import DropFolder
from tillguard.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS

LINE = "007;2024-03-01 10:00:00;1,50;K1;NA; SUCCESS ;T1"
ROW = ("007", at(1, "10:00"), "1,50", "K1", "NA", " SUCCESS ", "T1")
BLANK = (None,) * 7

# Maps each case to its file content and either the expected rows or a substring of the failure reason.
TEXT_CASES = {
    "plain": (f"{TRANSACTION_HEADER}\n{LINE}\n{LINE}", [ROW, ROW]),
    "windows": (f"\ufeff{TRANSACTION_HEADER}\r\n\r\n{LINE}\r\n", [ROW]),
    "late header": (f"\ufeff\n\r\n{TRANSACTION_HEADER}\n{LINE}\n\n", [ROW]),
    "reordered": (
        "terminal;transaction_date\nT9;2024-03-10 02:30:00",
        [(None, at(10, "02:30"), *BLANK[:4], "T9")],
    ),
    "quoted": (
        '"amount";"transaction_date";"oper_type"\n"a;""б""";"";"""";',
        "more fields",
    ),
    "quoted/whole": (
        '"amount";"transaction_date";"oper_type"\n"a;""б""";"";""""',
        [(None, None, 'a;"б"', None, '"', None, None)],
    ),
    "inner quote": (
        f'{TRANSACTION_HEADER}\n5" disk;;\\N;#',
        [('5" disk', None, "\\N", "#", None, None, None)],
    ),
    "long field": (
        f'{TRANSACTION_HEADER}\n"' + '"";' * 30_000 + '"',
        [('";' * 30_000, *BLANK[1:])],
    ),
    "short lines": (
        f"{TRANSACTION_HEADER}\n1\n;;;\n ",
        [("1", *BLANK[1:]), BLANK, (" ", *BLANK[1:])],
    ),
    "only header": (TRANSACTION_HEADER, []),
    "_old/a+b 100% [x]": (f"{TRANSACTION_HEADER}\n{LINE}", [ROW]),
    "_old": (f"{TRANSACTION_HEADER}\n{LINE}", [ROW]),
    "филиал=7": (f"{TRANSACTION_HEADER}\n{LINE}", [ROW]),
    "no bytes": (b"", "no header"),
    "only blank lines": ("\n\r\n", "no header"),
    "other encoding": (
        f"{TRANSACTION_HEADER}\n{LINE}\nПлатёж".encode("cp1251"),
        "UTF-8",
    ),
    "cut in a letter": (f"{TRANSACTION_HEADER}\n{LINE}я".encode()[:-1], "UTF-8"),
    "no time column": ("transaction_id;amount\n1;2", "lacks"),
    "unknown column": (f"{TRANSACTION_HEADER};shift", "unknown"),
    "nameless column": (f"{TRANSACTION_HEADER};", "unknown"),
    "repeated column": (f"{TRANSACTION_HEADER};amount", "repeats"),
    "repeated header": (f"{TRANSACTION_HEADER}\n{LINE}\n{TRANSACTION_HEADER}", "again"),
    "overfull": (f"{TRANSACTION_HEADER}\n{LINE}\n{LINE};", "more fields"),
    **{
        f"bad time {i}": (f"{TRANSACTION_HEADER}\n{LINE}\n1;{timestamp}", "real time")
        for i, timestamp in enumerate(
            [
                "2023-02-29 10:00:00",
                "2024-03-01 24:00:00",
                "2024-03-01 10:00:60",
                "2024-03-01",
                " 2024-03-01 10:00:00",
                " ",
            ]
        )
    },
}
RICH_STRINGS = """<si><t>date</t></si><si><r><t>pass</t></r><r><rPr><b/></rPr><t>port</t></r></si>
    <si><t xml:space="preserve"> a_x000D_&amp;</t><rPh><t>hint</t></rPh></si><si><t/></si>"""
RICH_SHEET = """<row><c t="s"><v>1</v></c><c t="s"><v>0</v></c></row>
    <row r="4"><c t="s"><v>2</v></c><c s="1"><f>TODAY()</f><v>45352.99</v></c></row>
    <row><c t="s"><v>3</v></c><c s="1"/></row><row><c><v>1.23456789E9</v></c></row>"""
BLACKLIST_CASES = {
    "mixed": (
        make_workbook(
            [
                ["date", None, "passport"],
                [45352, None, "0012 3"],
                [],
                ["2024-03-02"],
                [None, "stray"],
                [None, 1, 12.0],
            ]
        ),
        [("0012 3", march(1)), (None, march(2)), ("12", None)],
    ),
    "formatted": (
        make_raw_workbook(RICH_SHEET, RICH_STRINGS),
        [(" a\r&", march(1)), ("1234567890", None)],
    ),
    "far dates": (
        make_workbook([["date", "passport"], [0], ["9999-12-31"]]),
        [(None, date(1899, 12, 30)), (None, date.max)],
    ),
    "only header": (make_workbook([["passport", "date"]]), []),
    "no rows": (make_workbook([]), "row 1"),
    "header in row two": (make_workbook([[], ["date", "passport"]]), "row 1"),
    "extra header": (make_workbook([["date", "passport", "date"]]), "row 1"),
    "impossible date": (
        make_workbook([["date", "passport"], [45352, "1"], ["2023-02-29", "2"]]),
        "real date",
    ),
    "digits as text": (
        make_workbook([["date", "passport"], ["20240301", "2"]]),
        "real date",
    ),
    "huge date": (make_workbook([["date", "passport"], [10**12, "2"]]), "real date"),
    "cut off": (make_workbook([["date", "passport"]])[:-40], "unreadable"),
    "broken sheet": (
        make_raw_workbook(RICH_SHEET + "<row>", RICH_STRINGS),
        "unreadable",
    ),
    "missing string": (make_raw_workbook(RICH_SHEET), "unreadable"),
    "no bytes": (b"", "unreadable"),
}


@pytest.fixture
def drop(spark, tmp_path):
    """Return a function that adds files to a temporary drop folder and returns the DropFolder."""
    return lambda files: DropFolder(spark, write_files(tmp_path / "drop [1]", files))


def make_terminals_file(*terminal_ids) -> bytes:
    return make_workbook(
        [
            TERMINAL_HEADER,
            *(
                [terminal_id, "POS", "North", "Main Street"]
                for terminal_id in terminal_ids
            ),
        ]
    )


@pytest.mark.parametrize(
    "feed, cases",
    [(TRANSACTIONS, TEXT_CASES), (BLACKLIST, BLACKLIST_CASES)],
    ids=["text", "workbooks"],
)
def test_each_file_loads_atomically_or_fails_with_reason(warehouse, drop, feed, cases):
    cases = {
        f"{folder}/{feed.name}_01032024.{feed.extension}": case
        for folder, case in cases.items()
    }
    result = stage_files(
        warehouse, drop({path: content for path, (content, _) in cases.items()}), [feed]
    )
    outcomes = {row.file_path: row for row in result.outcomes.collect()}
    staged_rows = warehouse.read(feed.staging).collect()
    assert outcomes.keys() == cases.keys() and not result.succeeded
    for path, (_, expected) in cases.items():
        actual = Counter(
            tuple(row)[:-2] for row in staged_rows if row.file_path == path
        )
        if isinstance(expected, str):
            assert (
                expected in (outcomes[path].reason or "")
                and not outcomes[path].loaded
                and not actual
            ), path
        else:
            assert actual == Counter(expected), path
            assert (
                outcomes[path].row_count == len(expected)
                and outcomes[path].reason is None
            ), path


def test_large_file_is_split_across_tasks(spark, warehouse, drop):
    rows = [make_transaction(i, at(1, "10:00"), card="карта") for i in range(5000)]
    folder = drop(
        {"transactions_01032024.txt": make_transactions_csv(rows).replace("\n", "\r\n")}
    )
    with with_setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        chunks_per_partition = count_rows(
            folder.text_pieces(folder.listing()).selectExpr("spark_partition_id()")
        )
        assert chunks_per_partition.total() > 10 and len(chunks_per_partition) > 1
        stage_files(warehouse, folder, [TRANSACTIONS])
    assert count_rows(
        warehouse.read(schemas.STG_TRANSACTIONS).drop("file_path")
    ) == Counter(rows)


def test_staging_succeeds_without_feed_files(warehouse, drop):
    unmatched_filenames = [
        "Transactions_01032024.txt",
        "transactions_01032024.txt.tmp",
        "~$terminals_01032024.xlsx",
        "transactions_31022024.txt",
    ]
    result = stage_files(
        warehouse, drop(dict.fromkeys(unmatched_filenames, TRANSACTION_HEADER))
    )
    assert (
        result.succeeded
        and result.outcomes.isEmpty()
        and warehouse.read(schemas.LOAD_LEDGER).isEmpty()
    )


def test_missing_drop_folder_raises(spark, warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        stage_files(warehouse, DropFolder(spark, str(tmp_path / "mistyped")))


def test_latest_loaded_workbook_per_branch_is_current(warehouse, drop):
    files = {
        "a/terminals_31032024.xlsx": make_terminals_file("old"),
        "a/terminals_01042024.xlsx": make_terminals_file("new", 7),
        "a/terminals_02042024.xlsx": b"damaged",
        "b/terminals_30032024.xlsx": make_terminals_file("closed"),
        "terminals_01032024.xlsx": make_terminals_file("top"),
    }
    stage_files(warehouse, drop(files), [TERMINALS])
    stage_files(
        warehouse,
        drop({"b/terminals_31032024.xlsx": make_terminals_file()}),
        [TERMINALS],
    )
    assert count_rows(warehouse.read(schemas.STG_TERMINALS), "terminal_id") == {
        "new": 1,
        "7": 1,
        "top": 1,
    }
    assert count_rows(
        staged_workbook_rows(warehouse).filter("NOT is_latest"), "terminal_id"
    ) == {"old": 1, "closed": 1}


def test_snapshot_is_deferred_until_all_workbooks_load(warehouse, drop):
    files = {
        "a/terminals_01032024.xlsx": make_terminals_file("a1"),
        "a/terminals_02032024.xlsx": make_terminals_file("a2"),
    }
    stage_files(
        warehouse,
        drop(files | {"b/terminals_02032024.xlsx": b"damaged"}),
        [TERMINALS],
        whole_snapshots=True,
    )
    assert count_rows(warehouse.read(TERMINALS.staging), "terminal_id") == {"a1": 1}
    stage_files(
        warehouse,
        drop({"b/terminals_02032024.xlsx": make_terminals_file("b2")}),
        [TERMINALS],
        whole_snapshots=True,
    )
    assert count_rows(warehouse.read(TERMINALS.staging), "terminal_id") == {
        "a1": 1,
        "a2": 1,
        "b2": 1,
    }


@pytest.mark.parametrize(
    "table",
    [schemas.STG_TRANSACTIONS, schemas.FILE_OUTCOMES, schemas.LOAD_LEDGER],
    ids=lambda spec: spec.name,
)
def test_interrupted_run_resumes_and_retries_only_failed_files(
    warehouse, drop, stop_before_commit, table
):
    valid_path = "a/transactions_01032024.txt"
    invalid_path = "a/transactions_02032024.txt"
    folder = drop(
        {valid_path: f"{TRANSACTION_HEADER}\n{LINE}", invalid_path: "nonsense"}
    )
    stop_before_commit(table)
    with pytest.raises(Stop):
        stage_files(warehouse, folder, [TRANSACTIONS])
    for _ in range(2):
        stage_files(warehouse, folder, [TRANSACTIONS])

    ledger_df = warehouse.read(schemas.LOAD_LEDGER)
    assert count_rows(warehouse.read(schemas.STG_TRANSACTIONS), "file_path") == {
        valid_path: 1
    }
    assert count_rows(ledger_df, "file_name", "processed_flg", "backup_path") == {
        (valid_path, True, f"archive/{valid_path}.backup"): 1,
        (invalid_path, False, None): 2,
    }
    assert len(count_rows(ledger_df.filter("load_dt IS NOT NULL"), "id")) == 3
    archived = {
        path: path.read_text()
        for path in Path(warehouse.location, "archive").rglob("*.backup")
    }
    assert archived == {
        Path(
            warehouse.location, f"archive/{valid_path}.backup"
        ): f"{TRANSACTION_HEADER}\n{LINE}"
    }


def test_resumed_run_stages_rows_appended_after_interruption(
    warehouse, drop, stop_before_commit
):
    path = "a/transactions_01032024.txt"
    rows = [make_transaction(i, at(1, "10:00")) for i in (1, 2)]
    folder = drop(
        {
            path: make_transactions_csv(rows[:1]),
            "a/terminals_01032024.xlsx": make_terminals_file("T1"),
        }
    )
    stop_before_commit(schemas.LOAD_LEDGER)
    with pytest.raises(Stop):
        stage_files(warehouse, folder)
    assert count_rows(
        stage_files(
            warehouse, drop({path: make_transactions_csv(rows)}), [TRANSACTIONS]
        ).outcomes,
        "row_count",
    ) == {2: 1}
    stage_files(warehouse, folder, [TERMINALS])
    assert count_rows(warehouse.read(schemas.STG_TRANSACTIONS), "transaction_id") == {
        "01": 1,
        "02": 1,
    }
    assert count_rows(warehouse.read(TERMINALS.staging), "terminal_id") == {"T1": 1}


def test_rows_from_interrupted_run_are_not_loaded(warehouse, drop, stop_before_commit):
    stop_before_commit(schemas.LOAD_LEDGER)
    with pytest.raises(Stop):
        stage_files(
            warehouse,
            drop({"transactions_01032024.txt": f"{TRANSACTION_HEADER}\n{LINE}"}),
            [TRANSACTIONS],
        )
    assert load_warehouse(warehouse, DOCUMENTED)[schemas.FACT_TRANSACTIONS.name] == 0


def test_retry_opens_only_failed_file(warehouse, drop, tmp_path, monkeypatch):
    files = {
        f"branch{i}/transactions_01032024.txt": f"{TRANSACTION_HEADER}\n{LINE}"
        for i in range(20)
    }
    failed_path = "branch7/transactions_01032024.txt"
    log_path = tmp_path / "opened"
    original_read = file_tasks.text_stretch
    stage_files(warehouse, drop(files | {failed_path: "nonsense"}), [TRANSACTIONS])

    def read_and_log_path(folder, path, *byte_range):
        with log_path.open("a") as log:
            print(path, file=log)
        return original_read(folder, path, *byte_range)

    monkeypatch.setattr(file_tasks, "text_stretch", read_and_log_path)
    assert stage_files(warehouse, drop(files), [TRANSACTIONS]).loaded_files == 1
    assert (
        log_path.read_text().split() == [failed_path]
        and warehouse.read(schemas.STG_TRANSACTIONS).count() == 20
    )


@pytest.mark.parametrize("length", [1, 2, 3, 7, 100])
def test_byte_ranges_of_any_length_yield_each_line_once(tmp_path, monkeypatch, length):
    monkeypatch.setattr(file_tasks, "PIECE_BYTES", 4)
    text = "\nзаголовок\r\na\n\n\nb;c\nlast"
    folder = file_tasks.open_folder(
        "file:" + write_files(tmp_path, {"file": f"\ufeff{text}"})
    )
    rows = [
        row
        for start in range(0, 40, length)
        for row in file_tasks.text_stretch(folder, "file", start, length)
    ]
    assert {header for _, header, _ in rows} == {"заголовок"}
    assert [
        line for *_, chunk in rows for line in chunk.decode().splitlines()
    ] == text.splitlines()


def test_strict_mode_stages_nothing_if_any_file_fails(warehouse, drop):
    folder = drop(
        {
            "transactions_01032024.txt": f"{TRANSACTION_HEADER}\n{LINE}",
            "transactions_02032024.txt": "nonsense",
        }
    )
    with pytest.raises(DataQualityError):
        stage_files(replace(warehouse, strict=True), folder, [TRANSACTIONS])
    assert warehouse.read(schemas.STG_TRANSACTIONS).isEmpty()
    assert count_rows(warehouse.read(schemas.FILE_OUTCOMES), "file_path") == {
        "transactions_02032024.txt": 1
    }


def read_with_stdlib(data_dir: str) -> Counter:
    rows = Counter()
    for file in pq.read_table(f"{data_dir}/feed_files.parquet").to_pylist():
        path_match = re.fullmatch(
            r"(?:.*/)?transactions_(\d{8})\.txt", file["file_path"]
        )
        try:
            file_date = datetime.strptime(path_match[1], "%d%m%Y").date()
            header, *lines = csv.reader(
                filter(None, file["file_bytes"].decode("utf-8-sig").splitlines()),
                delimiter=";",
            )
            records = [
                {column: text or None for column, text in zip(header, line)}
                for line in lines
            ]
            for record in (
                record for record in records if record.get("transaction_date")
            ):
                text = re.fullmatch(r".{10} .{8}", record["transaction_date"])[0]
                record["transaction_date"] = datetime.strptime(
                    text, "%Y-%m-%d %H:%M:%S"
                )
        except (TypeError, ValueError):
            continue
        is_valid_header = "transaction_date" in header and len(header) == len(
            set(header) & schemas.TRANSACTION_COLUMNS.keys()
        )
        if is_valid_header and all(len(line) <= len(header) for line in lines):
            rows.update(
                (
                    file["file_path"],
                    file_date,
                    *map(record.get, schemas.TRANSACTION_COLUMNS),
                )
                for record in records
            )
    return rows


@pytest.mark.parametrize(
    "query",
    [ingestion.stage_transaction_files, streams.stream_transaction_files],
    ids=["batch", "stream"],
)
def test_sample_text_files_match_stdlib_parser(spark, medium_data, query):
    expected = read_with_stdlib(medium_data)
    assert expected and count_rows(query(spark, medium_data)) == expected


def parse_first_sheet_with_regex(content: bytes) -> list[dict]:
    """Parse the first sheet into dicts keyed by header, using regular expressions instead of an XML parser."""
    archive = ZipFile(io.BytesIO(content))

    def find_in_part(pattern: str, part: str) -> list:
        return re.findall(pattern, archive.read(f"xl/{part}").decode(), re.DOTALL)

    def to_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    relationship_id = find_in_part(r'<sheet [^>]*r:id="(\w+)"', "workbook.xml")[0]
    sheet_path = find_in_part(
        rf'Id="{relationship_id}"[^>]*Target="([^"]*)"', "_rels/workbook.xml.rels"
    )[0]
    shared_strings = [
        to_text(item) for item in find_in_part("<si>(.*?)</si>", "sharedStrings.xml")
    ]
    rows = defaultdict(dict)
    for column, row, attrs, xml in find_in_part(
        r'<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', sheet_path
    ):
        value = (
            shared_strings[int(to_text(xml))]
            if 't="s"' in attrs
            else to_text(xml) if "t=" in attrs else int(float(to_text(xml)))
        )
        rows[row][column] = None if value == "" else value
    header = rows.pop("1", {})
    return [
        {name: cells.get(column) for column, name in header.items()}
        for cells in rows.values()
    ]


@pytest.mark.parametrize(
    "query, feed",
    [
        (ingestion.stage_terminal_workbooks, TERMINALS),
        (ingestion.stage_blacklist_workbooks, BLACKLIST),
    ],
    ids=["terminals", "blacklist"],
)
def test_sample_workbooks_match_regex_parser(spark, medium_data, query, feed):
    def cast_value(value, data_type: str):
        if value is None or data_type == "string":
            return None if value is None else str(value)
        return (
            date(1899, 12, 30) + timedelta(value)
            if isinstance(value, int)
            else date.fromisoformat(value)
        )

    expected = Counter()
    for file in pq.read_table(f"{medium_data}/feed_files.parquet").to_pylist():
        if re.search(rf"/{feed.name}_\d{{8}}\.xlsx$", file["file_path"]):
            with suppress(BadZipFile, KeyError, ValueError):
                rows = parse_first_sheet_with_regex(file["file_bytes"])
                values = [
                    [
                        cast_value(row[name], data_type)
                        for name, data_type in feed.columns.items()
                    ]
                    for row in rows
                ]
                expected.update((file["file_path"], *row) for row in values)
    assert (
        expected
        and count_rows(query(spark, medium_data).drop("file_date", "is_latest"))
        == expected
    )


def test_outcomes_ledger_and_staged_rows_reconcile_for_sample_files(spark, medium_data):
    outcomes = {
        row.file_path: row
        for row in ingestion.stage_all_feeds(spark, medium_data).collect()
    }
    staging_queries = (
        ingestion.stage_transaction_files,
        ingestion.stage_terminal_workbooks,
        ingestion.stage_blacklist_workbooks,
    )
    staged_counts = sum(
        (
            count_rows(query(spark, medium_data), "file_path")
            for query in staging_queries
        ),
        Counter(),
    )
    assert staged_counts == {
        path: row.row_count for path, row in outcomes.items() if row.row_count
    }

    old_ledger_df = spark.read.parquet(f"{medium_data}/load_ledger.parquet")
    new_ledger_df = ingestion.resume_file_ingestion(spark, medium_data)
    processed_files = count_rows(old_ledger_df.filter("processed_flg"), "file_name")
    assert (
        old_ledger_df.exceptAll(new_ledger_df).isEmpty()
        and len(count_rows(new_ledger_df, "id")) == new_ledger_df.count()
    )
    assert count_rows(
        new_ledger_df.exceptAll(old_ledger_df), "file_name", "processed_flg"
    ) == {
        (path, row.loaded): 1
        for path, row in outcomes.items()
        if path not in processed_files
    }
