from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tillguard.functions.amounts import amount_value, parse_exact_amount
from tillguard.functions.text import (
    backup_path,
    business_date,
    file_name,
    full_name,
    parent_folder,
)
from tillguard.functions.times import elapsed, period_start


def evaluate(spark, expression, cases: dict, schema: str = "value string") -> dict:
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            (
                row[0]
                for row in spark.createDataFrame(rows, schema)
                .select(expression)
                .collect()
            ),
        )
    )


def test_parse_amount_rounds_to_cents_half_away_from_zero(spark):
    cases = {
        "1046,40": Decimal("1046.40"),
        " 7.005 ": Decimal("7.01"),
        "-7,005": Decimal("-7.01"),
        "+3": Decimal(3),
        "0," + "004" + "9" * 50: Decimal(0),
        "9" * 15 + ",999": Decimal(10**15),
    } | dict.fromkeys(
        [
            "1 046,40",
            "2.973,93",
            "5,",
            ",5",
            "1e3",
            "5\n",
            "\t5",
            "٥",
            "9" * 16,
            "NA",
            "",
            None,
        ]
    )
    assert evaluate(spark, amount_value("value"), cases) == cases


def test_parse_exact_amount_preserves_up_to_eighteen_decimal_places(spark):
    cases = {
        "7,005": Decimal("7.005"),
        "0." + "1" * 18: Decimal("0." + "1" * 18),
        "0." + "1" * 19: None,
    }
    assert evaluate(spark, parse_exact_amount("value"), cases) == cases


def test_full_name_requires_first_and_last_name_but_not_patronymic(spark):
    cases = {
        ("A", "B", "C"): "A B C",
        ("A", " B", None): "A  B ",
        (None, "B", "C"): None,
        ("A", None, "C"): None,
    }
    assert (
        evaluate(
            spark,
            full_name(),
            cases,
            "last_name string, first_name string, patronymic string",
        )
        == cases
    )


def test_business_date_parses_only_valid_dates_from_file_names(spark):
    cases = {
        "a_1/x_29022024.txt": date(2024, 2, 29),
        "x_01042021.xlsx": date(2021, 4, 1),
    } | dict.fromkeys(
        [
            "x_29022023.txt",
            "x_01132024.txt",
            "x_01010000.txt",
            "x_1032024.txt",
            "x_01032024.txt.tmp",
            "x",
        ]
    )
    assert evaluate(spark, business_date("value"), cases) == cases


def test_path_helpers_return_parent_folder_file_name_and_backup_path(spark):
    paths_df = spark.createDataFrame([("а/б/в.txt",), ("top.txt",)], "path string")
    parts_df = paths_df.select(
        parent_folder("path"), file_name("path"), backup_path("path")
    )
    assert [tuple(row) for row in parts_df.collect()] == [
        ("а/б/", "в.txt", "archive/а/б/в.txt.backup"),
        ("", "top.txt", "archive/top.txt.backup"),
    ]


def test_time_arithmetic_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    times_df = spark.sql(
        """SELECT TIMESTAMP_NTZ'2024-03-10 01:59:59.5' AS a, TIMESTAMP_NTZ'2024-03-10 02:30:00' AS b,
                                TIMESTAMP_NTZ'1969-12-31 23:57:00' AS c"""
    )
    actual = times_df.select(
        elapsed("a", "b", timedelta(seconds=1)), period_start("c", timedelta(minutes=5))
    ).first()
    assert tuple(actual) == (1800.5, datetime(1969, 12, 31, 23, 55))
