"""Definitions of the three daily feeds, with file name parsing, load status tracking and file validation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillguard import schemas
from tillguard.functions.text import business_date, file_name, parent_folder
from tillguard.schemas import TableSpec
from tillguard.sources.delimited import read_transaction_files
from tillguard.sources.drop_folder import DropFolder, repartition_files
from tillguard.sources.workbooks import workbook_records


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed of ``<name>_DDMMYYYY.<extension>`` files whose ``columns`` are loaded into a ``staging`` table."""

    name: str
    extension: str
    columns: Mapping[str, str]
    staging: TableSpec

    def decode(self, folder: DropFolder, files_df: DataFrame) -> DataFrame:
        """Parse files into records of ``file_path``, ``is_header``, a nullable ``problem`` and the feed's columns."""
        if self.extension == "txt":
            return read_transaction_files(folder, files_df)
        columns_ddl = ", ".join(
            f"{name} {dtype}" for name, dtype in self.columns.items()
        )
        return folder.map_files(
            repartition_files(files_df.select("file_path")),
            partial(workbook_records, columns=dict(self.columns)),
            f"file_path string, is_header boolean, problem string, {columns_ddl}",
        )


TRANSACTIONS = Feed(
    "transactions", "txt", schemas.TRANSACTION_COLUMNS, schemas.STG_TRANSACTIONS
)
TERMINALS = Feed(
    "terminals", "xlsx", schemas.TERMINAL_COLUMNS, schemas.STG_TERMINAL_SNAPSHOTS
)
BLACKLIST = Feed(
    "passport_blacklist",
    "xlsx",
    {"passport": "string", "date": "date"},
    schemas.STG_BLACKLIST,
)
FEEDS = (TRANSACTIONS, TERMINALS, BLACKLIST)

# Maps source headers to staging column names where they differ.
STAGING_COLUMN_RENAMES = {"date": "entry_dt"}


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Add ``feed`` and ``file_date`` columns parsed from the file name; both are null for non-feed files."""
    pattern = "|".join(
        rf"{feed.name}(?=_[0-9]{{8}}\.{feed.extension}\z)" for feed in FEEDS
    )
    feed = F.regexp_extract(file_name("file_path"), rf"\A({pattern})", 1)
    file_date = business_date("file_path")
    is_feed_file = (feed != "") & file_date.isNotNull()
    return files_df.withColumns(
        {
            "feed": F.when(is_feed_file, feed),
            "file_date": F.when(is_feed_file, file_date),
        }
    )


def with_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parse file names and add a ``status`` column: ignored, processed, retry or new."""
    attempts = ledger.groupBy(F.col("file_name").alias("file_path")).agg(
        F.count_if("processed_flg").alias("successes")
    )
    status = F.expr("""
        CASE WHEN feed IS NULL THEN 'ignored' WHEN successes > 0 THEN 'processed'
             WHEN successes = 0 THEN 'retry' ELSE 'new' END""")
    return (
        parse_file_names(files)
        .join(attempts, "file_path", "left")
        .withColumn("status", status)
        .drop("successes")
    )


def pending_files(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the feed files not marked as processed in the ledger."""
    return (
        with_status(files_df, ledger_df)
        .filter("status IN ('new', 'retry')")
        .drop("status")
    )


def late_files(arrivals_df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of feed files that finished arriving after 01:00 on the day after their file date."""
    deadline_expr = "CAST(file_date AS timestamp_ntz) + INTERVAL 25 HOURS"
    return (
        parse_file_names(arrivals_df)
        .filter(f"arrived_at > {deadline_expr}")
        .select("file_path")
    )


def with_load_order(files_df: DataFrame) -> DataFrame:
    """Add ``load_order``, ranking pending files by date per folder and feed. Each group has at most one file a day."""
    is_pending = F.col("status").isin("new", "retry")
    window = Window.partitionBy(
        parent_folder("file_path"), "feed", F.when(~is_pending, F.col("file_path"))
    )
    return files_df.withColumn(
        "load_order",
        F.when(is_pending, F.row_number().over(window.orderBy("file_date"))),
    )


def file_outcomes(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return the load outcome of each file. A single invalid record fails the entire file."""
    file_stats_df = records_df.groupBy("file_path").agg(
        F.count_if("is_header").alias("headers"),
        F.count("*").alias("records"),
        F.min("problem").alias("problem"),
    )
    failure_reason = F.expr("""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN coalesce(headers, 0) = 0 THEN 'the file has no header'
             WHEN headers > 1 THEN 'the header comes again among the data' END""")
    return (
        files_df.join(file_stats_df, "file_path", "left")
        .withColumn("reason", failure_reason)
        .withColumns(
            {
                "loaded": F.isnull("reason"),
                "row_count": F.expr("if(reason IS NULL, records - 1, 0)"),
            }
        )
        .select(*schemas.FILE_OUTCOMES.names)
    )
