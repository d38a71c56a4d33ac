"""Test data builders. All people, passports, phone numbers, cards and corrupt files here are synthetic."""

from __future__ import annotations

import io
import random
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillguard import schemas
from tillguard.schemas import TableSpec
from tillguard.sources.extracts import (
    DATABASE_NAMES,
    EXTRACT_NAMES,
    FEED_FILES,
    FRAUD_REVIEWS,
)

Tables = Mapping[TableSpec, Iterable[Sequence]]

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}
TRANSACTION_HEADER = ";".join(schemas.TRANSACTION_COLUMNS)
TERMINAL_HEADER = list(schemas.TERMINAL_COLUMNS)
FAR_FUTURE_DATE = date(2030, 1, 1)

HIT_COLUMNS = ("rule_code", "transaction_id")
# IDs of the transactions in the boundary tables that each rule set must flag.
DOCUMENTED_HITS = {
    "passport": [2, 4],
    "contract": [6, 8],
    "city": [10, 14, 15, 19],
    "probing": [29],
}
CODED_HITS = {
    "passport": [2],
    "contract": [6, 7, 8],
    "city": [10, 14, 14, 15, 15],
    "probing": [21, 29],
}


class Stop(Exception):
    """Raised to simulate a killed job."""


def march(day: int) -> date:
    return date(2024, 3, day)


def at(day: int, time: str) -> datetime:
    return datetime.fromisoformat(f"{march(day)} {time}")


def make_transaction(
    number,
    time,
    card="K1",
    terminal="T1",
    result="SUCCESS",
    amount="10,00",
    delivered=None,
) -> tuple:
    """Build a staging transaction row. The delivery date defaults to the transaction date."""
    transaction_id = None if number is None else f"{number:02d}"
    return (
        transaction_id,
        time,
        amount,
        card,
        "PAYMENT",
        result,
        terminal,
        delivered or time.date(),
    )


def make_terminal(terminal_id, city, day: int, address="Main Street") -> tuple:
    return terminal_id, "POS", city, address, march(day)


def make_client(
    client_id, passport, valid_to=None, phone=None, patronymic="Ильинична"
) -> tuple:
    return client_id, "Тестова", "Анна", patronymic, None, passport, valid_to, phone


def make_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows in the spec's column order. Missing trailing values become null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in spec.columns.items()]
    )
    return pa.Table.from_pylist([dict(zip(spec.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.ddl)


def write_tables(output_dir: Path, tables: Tables, later: Tables | None = None) -> str:
    """Write Parquet extracts. Omitted tables are empty; source tables omitted from ``later`` are unchanged."""
    output_dir.mkdir(exist_ok=True)
    for spec, name in EXTRACT_NAMES.items():
        table = make_arrow_table(spec, tables.get(spec, ()))
        lineage_columns = ["file_path"] if "file_path" in spec.defaults else []
        pq.write_table(
            table.drop_columns(lineage_columns), output_dir / f"{name}.parquet"
        )
    for spec in DATABASE_NAMES:
        rows = (later or {}).get(spec, tables.get(spec, ()))
        pq.write_table(
            make_arrow_table(spec, rows),
            output_dir / f"{EXTRACT_NAMES[spec]}_later.parquet",
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, bytes | str]) -> str:
    for path, content in files.items():
        (output_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count occurrences of each row, or of each value when a single column is given."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        row[0] if len(columns) == 1 else tuple(row) for row in collected_rows
    )


def hits_to_counter(hits: Mapping[str, Sequence[int]]) -> Counter:
    """Convert transaction numbers per rule to the format :func:`count_rows` returns for ``HIT_COLUMNS``."""
    return Counter(
        (rule_code, f"{number:02d}")
        for rule_code, numbers in hits.items()
        for number in numbers
    )


def make_transactions_csv(rows: Iterable[Sequence]) -> str:
    lines = (
        ";".join("" if value is None else str(value) for value in row[:7])
        for row in rows
    )
    return "\n".join([TRANSACTION_HEADER, *lines]) + "\n"


def make_workbook(rows: Sequence[Sequence]) -> bytes:
    """Build an XLSX workbook of inline strings and numbers, omitting cells whose value is None."""

    def render_cell(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    xml_rows = (
        f'<row r="{row_number}">{"".join(render_cell(f"{letter}{row_number}", value) for letter, value in zip("ABCDEFG", row))}</row>'
        for row_number, row in enumerate(rows, 1)
    )
    return make_raw_workbook("".join(xml_rows))


def make_raw_workbook(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first tab is stored as the second sheet, as happens when tabs are reordered."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>
            <sheet name="data" sheetId="2" r:id="rId2"/><sheet name="notes" sheetId="1" r:id="rId1"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="rId1" Type="{relationships_ns}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="rId2" Type="{relationships_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="rId3" Type="{relationships_ns}/sharedStrings" Target="sharedStrings.xml"/></Relationships>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData><row><c><v>1</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as package:
        for name, xml in parts.items():
            package.writestr(name, xml)
    return buffer.getvalue()


def make_boundary_tables() -> dict[TableSpec, list[tuple]]:
    """Build tables with 30 transactions exactly at, or just beyond, the rule thresholds."""
    declined = {"result": "FAILURE"}
    cities_by_day = {
        1: {"T1": "North", "T2": "South", "T3": "North", "T4": "East"},
        2: {"T1": "North", "T2": "South", "T3": "South", "T5": "East"},
        3: {"T1": "North", "T2": "South", "T3": "South", "T4": "East", "T5": "East"},
    }
    return {
        schemas.STG_CLIENTS: [
            make_client("C1", "P1"),
            make_client("C2", "P2", patronymic=None),
            make_client("C3", "P3", valid_to=march(1)),
            make_client("VIP-4", "P4"),
            make_client("C5", "P5"),
        ],
        schemas.STG_ACCOUNTS: [
            *((f"A{n}", FAR_FUTURE_DATE, f"C{n}") for n in (1, 2, 3)),
            ("A4", march(1), "VIP-4"),
            ("A5", FAR_FUTURE_DATE, "VIP-4"),
            ("A6", None, "C5"),
        ],
        schemas.STG_CARDS: [(f"K{n}", "A1") for n in range(11, 17)]
        + [(f"K{n}", f"A{n}") for n in range(2, 7)],
        schemas.STG_BLACKLIST: [("P2", march(2), march(2))],
        schemas.STG_TERMINAL_SNAPSHOTS: [
            make_terminal(*row, day)
            for day, terminal_cities in cities_by_day.items()
            for row in terminal_cities.items()
        ],
        schemas.STG_TRANSACTIONS: [
            make_transaction(1, at(1, "23:59:59"), "K2"),
            make_transaction(2, at(2, "00:00"), "K2"),
            make_transaction(3, at(1, "23:59:59"), "K3"),
            make_transaction(4, at(2, "00:00"), "K3"),
            make_transaction(5, at(1, "23:59:59"), "K4"),
            make_transaction(6, at(2, "00:00"), "K4"),
            make_transaction(7, at(2, "10:00"), "K5"),
            make_transaction(8, at(1, "10:00"), "K6"),
            make_transaction(9, at(1, "10:00"), "K11"),
            make_transaction(10, at(1, "11:00"), "K11", "T2"),
            make_transaction(11, at(1, "12:00:01"), "K11"),
            make_transaction(12, at(1, "13:00"), "K12"),
            make_transaction(13, at(1, "13:10"), "K12"),
            make_transaction(14, at(1, "13:40"), "K12", "T2"),
            make_transaction(15, at(1, "13:50"), "K12", "T2"),
            make_transaction(16, at(1, "14:00"), "K13"),
            make_transaction(17, at(1, "14:00"), "K13", "T2"),
            make_transaction(18, at(2, "09:00"), "K14"),
            make_transaction(19, at(2, "09:30"), "K14", "T3"),
            make_transaction(20, at(1, "15:00"), "K15", amount="1000,00", **declined),
            make_transaction(21, at(1, "15:20"), "K15", amount="900,00"),
            make_transaction(22, at(1, "16:00"), "K15", amount="500,00", **declined),
            make_transaction(23, at(1, "16:20:01"), "K15", amount="400,00"),
            make_transaction(24, at(1, "17:00"), "K15", amount="500,00", **declined),
            make_transaction(25, at(1, "17:01"), "K15", amount="500,00"),
            make_transaction(26, at(1, "18:00"), "K16", amount="400,00", **declined),
            make_transaction(27, at(1, "18:05"), "K16", amount="300,00", **declined),
            make_transaction(28, at(1, "18:10"), "K16", amount="200,00", **declined),
            make_transaction(29, at(1, "18:20"), "K16", amount="100,00"),
            make_transaction(30, at(1, "18:21"), "K16", amount="50,00"),
        ],
    }


def make_edge_case_tables(seed: int = 7) -> dict[TableSpec, list[tuple]]:
    """Generate a small banking dataset with frequent nulls, duplicates, ties, late-arriving rows and extreme values."""
    rng = random.Random(seed)
    days = [march(day) for day in (9, 10, 16, 17, 19, 26, 27, 28, 29, 30)]
    cards = [f"K{n}" for n in range(24)]
    terminals = [f"T{n}" for n in range(9)]
    cities = [
        "Север",
        "Север",
        "Север",
        "СЕВЕР",
        "Юг ",
        "\U0001f3d9",
        "\uff5e",
        "",
        None,
    ]

    def inject_noise(rows: list[tuple], n_nullable: int) -> list[tuple]:
        """Duplicate some rows, randomly null values in the first ``n_nullable`` columns, and shuffle the result."""
        noisy_rows = [
            tuple(
                None if i < n_nullable and rng.random() < 0.03 else value
                for i, value in enumerate(row)
            )
            for row in rows + rng.sample(rows, len(rows) // 12)
        ]
        return rng.sample(noisy_rows, len(noisy_rows))

    def format_amount(amount: float) -> str:
        standard = f"{amount:.2f}".replace(".", ",")
        edge_cases = [
            f" {amount:.3f} ",
            f"+{amount:.0f}",
            f"-{standard}",
            f"{amount:.25f}",
            f"{standard}\n",
            "1 000,00",
            "NA",
            "",
            "9" * 15 + ",995",
        ]
        return rng.choice(edge_cases) if rng.random() < 0.15 else standard

    transactions = []
    for _ in range(330):
        day, card = rng.choice(days), rng.choice(
            ["K0"] * 10 + cards + ["K1 ", "unknown"]
        )
        start = at(day.day, "00:00") + timedelta(
            minutes=rng.choice([-10, 110, 170, rng.randrange(1440)])
        )
        extreme_times = [
            datetime(1969, 12, 31, 23, 50),
            datetime(6000, 1, 1),
            datetime(1500, 2, 28, 23, 55),
        ]
        time = rng.choice([start] * 30 + extreme_times)
        amount, n_attempts = rng.randrange(500, 900), rng.randrange(1, 7)
        for attempt in range(n_attempts):
            time += timedelta(
                seconds=rng.choice(
                    [0, 0.000001, 0.5, 60, 60, 400, 400, 400, 1200, 3600]
                )
            )
            amount -= rng.choice([0, 0.004, 40, 40, 40, 40, 40])
            result = (
                "SUCCESS"
                if attempt == n_attempts - 1
                else rng.choice(["FAILURE"] * 12 + ["success", "SUCCESS"])
            )
            delivery_date = day if rng.random() < 0.9 else rng.choice(days)
            transaction_id = f"{rng.randrange(12_000):05d}"
            operation_type = rng.choice(["PAYMENT", "PAYMENT", "WITHDRAW", "я" * 151])
            transactions.append(
                (
                    transaction_id,
                    time,
                    format_amount(amount),
                    card,
                    operation_type,
                    result,
                    rng.choice(terminals),
                    delivery_date,
                )
            )

    hot_key_rows = [
        (f"c{n}", at(17, "01:55"), row[2], "K0", *row[4:])
        for n, row in enumerate(transactions[:80])
    ]

    snapshots = []
    terminal_cities = {name: rng.choice(cities) for name in terminals[1:]}
    for day in days[1:4] + days[5:]:
        for name in terminal_cities:
            if rng.random() < 0.25:
                terminal_cities[name] = rng.choice(cities)
            for city in [terminal_cities[name], rng.choice(cities)][
                : rng.choice([0, 1, 1, 1, 1, 1, 2])
            ]:
                snapshots.append((name, "POS", city, "ж" * (250 + (name == "T3")), day))

    passports = [f"P{n}" for n in range(15)] + [""]
    phones = [f"+7 {n}" for n in range(12)] + [
        "+7 000 000-00-00",
        "+7 000 000-00-00",
        "",
        "P1",
    ]
    expiry_dates = [FAR_FUTURE_DATE] * 20 + days
    feed_paths = [
        f"b_{n}/{feed}_{day:%d%m%Y}.{extension}"
        for n in (1, 2)
        for feed, extension in (("transactions", "txt"), ("terminals", "xlsx"))
        for day in days
    ]
    invalid_paths = [
        "transactions_31022024.txt",
        "b_1/Transactions_01032024.txt",
        "terminals_01032024.txt",
        "terminals_01010000.xlsx",
        "x",
    ]
    return {
        schemas.STG_TRANSACTIONS: inject_noise(transactions, 7)
        + transactions[5:6] * 150
        + hot_key_rows,
        schemas.STG_TERMINAL_SNAPSHOTS: [
            *inject_noise(snapshots, 4),
            make_terminal(None, "Север", 19),
        ],
        schemas.STG_BLACKLIST: inject_noise(
            [
                (rng.choice(passports[:5] + ["Q"]), rng.choice(days), rng.choice(days))
                for _ in range(12)
            ],
            2,
        ),
        schemas.STG_CLIENTS: inject_noise(
            [
                make_client(
                    f"C{n}",
                    rng.choice(passports),
                    rng.choice(expiry_dates),
                    rng.choice(phones),
                )
                for n in range(18)
            ],
            8,
        ),
        schemas.STG_ACCOUNTS: inject_noise(
            [(f"A{n}", rng.choice(expiry_dates), f"C{n % 13}") for n in range(18)], 3
        ),
        schemas.STG_CARDS: inject_noise(
            [(card, f"A{n % 19}") for n, card in enumerate(cards)], 2
        ),
        FRAUD_REVIEWS: inject_noise(
            [
                (rng.choice(transactions)[0], march(30), rng.random() < 0.4)
                for _ in range(200)
            ],
            3,
        ),
        FEED_FILES: [
            (name, b"x" * len(name))
            for name in feed_paths[::2]
            + invalid_paths
            + ["passport_blacklist_29022024.xlsx"]
        ],
        schemas.LOAD_LEDGER: [
            (
                n,
                rng.choice(feed_paths + ["plain"]),
                rng.choice(days),
                None,
                rng.choice([True, False, None]),
            )
            for n in range(50)
        ],
    }
