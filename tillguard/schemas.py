"""Schemas for all staging, warehouse, report and metadata tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Sentinel end date for a version or entry that is still current.
OPEN_END = date(5999, 12, 31)

# Maximum length of string columns in code points, by column name.
DEFAULT_WIDTH = 150
COLUMN_WIDTHS = {
    "amount": 50,
    "card_num": 50,
    "client": 50,
    "client_id": 50,
    "passport": 50,
    "passport_num": 50,
    "phone": 50,
    "backup_path": 200,
    "event_type": 200,
    "file_name": 200,
    "fio": 250,
    "terminal_address": 250,
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, schema and storage layout.

    Attributes:
        columns: ordered mapping of column name to SQL type. The first column identifies the business entity.
        key: the columns expected to uniquely identify a row.
        defaults: default SQL expressions for the columns that a writer may omit.
        partition_by: the column used for directory partitioning.
        cluster_by: the column used to co-locate rows with equal values in reasonably sized files.
        sort_by: the columns to sort by within each file, so that filters on them can skip row groups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    cluster_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each string column. ``file_path`` is lineage metadata and has no limit."""
        string_columns = (
            name
            for name, data_type in self.columns.items()
            if data_type == "string" and name != "file_path"
        )
        return {name: COLUMN_WIDTHS.get(name, DEFAULT_WIDTH) for name in string_columns}

    @property
    def quarantine(self) -> TableSpec:
        """The companion table that stores this table's rejected rows, each with its rejection reason."""
        return TableSpec(
            f"{self.name}_quarantine",
            {**self.columns, "reason": "string"},
            defaults=self.defaults,
        )

    @property
    def overlong(self) -> TableSpec:
        """The companion table that records values exceeding their column's maximum length."""
        return TableSpec(
            f"{self.name}_overlong",
            {"key_value": "string", "column_name": "string", "value": "string"},
        )


TRANSACTION_COLUMNS = {
    "transaction_id": "string",
    "transaction_date": "timestamp_ntz",
    "amount": "string",
    "card_num": "string",
    "oper_type": "string",
    "oper_result": "string",
    "terminal": "string",
}
TERMINAL_COLUMNS = {
    "terminal_id": "string",
    "terminal_type": "string",
    "terminal_city": "string",
    "terminal_address": "string",
}
BLACKLIST_COLUMNS = {"passport": "string", "entry_dt": "date"}
CLIENT_COLUMNS = {
    "client_id": "string",
    "last_name": "string",
    "first_name": "string",
    "patronymic": "string",
    "date_of_birth": "date",
    "passport_num": "string",
    "passport_valid_to": "date",
    "phone": "string",
}
REPORT_COLUMNS = {
    "event_dt": "timestamp_ntz",
    "passport": "string",
    "fio": "string",
    "phone": "string",
    "event_type": "string",
}
HIT_KEY_COLUMNS = {"rule_code": "string", "transaction_id": "string"}
# File metadata used to detect whether a file has changed since it was last seen.
FILE_STATE_COLUMNS = {"size_bytes": "bigint", "modified_ns": "bigint"}

_DELIVERY_COLUMNS = {"file_date": "date", "file_path": "string"}
_AUDIT_COLUMNS = {"create_dt": "date", "update_dt": "date"}
_VALIDITY_COLUMNS = {"effective_from": "date", "effective_to": "date"}
_FILE_PATH_DEFAULT = {"file_path": "NULL"}
_EFFECTIVE_TO_DEFAULT = {"effective_to": f"DATE'{OPEN_END}'"}

STG_TRANSACTIONS = TableSpec(
    "stg_transactions",
    TRANSACTION_COLUMNS | _DELIVERY_COLUMNS,
    key=("transaction_id", "file_date"),
    defaults=_FILE_PATH_DEFAULT,
)
STG_TERMINAL_SNAPSHOTS = TableSpec(
    "stg_terminal_snapshots",
    TERMINAL_COLUMNS | _DELIVERY_COLUMNS,
    key=("terminal_id", "file_date"),
    defaults=_FILE_PATH_DEFAULT,
)
STG_TERMINALS = TableSpec(
    "stg_terminals", TERMINAL_COLUMNS | _DELIVERY_COLUMNS, key=("terminal_id",)
)
STG_BLACKLIST = TableSpec(
    "stg_passport_blacklist",
    BLACKLIST_COLUMNS | _DELIVERY_COLUMNS,
    key=("passport", "entry_dt", "file_date"),
    defaults=_FILE_PATH_DEFAULT,
)
STG_CLIENTS = TableSpec(
    "stg_clients", CLIENT_COLUMNS | _AUDIT_COLUMNS, key=("client_id",)
)
STG_ACCOUNTS = TableSpec(
    "stg_accounts",
    {"account": "string", "valid_to": "date", "client": "string"} | _AUDIT_COLUMNS,
    key=("account",),
)
STG_CARDS = TableSpec(
    "stg_cards",
    {"card_num": "string", "account": "string"} | _AUDIT_COLUMNS,
    key=("card_num",),
)

DIM_CLIENTS = TableSpec("dwh_dim_clients", CLIENT_COLUMNS, key=("client_id",))
DIM_ACCOUNTS = TableSpec(
    "dwh_dim_accounts",
    {"account_num": "string", "client": "string", "valid_to": "date"},
    key=("account_num",),
)
DIM_CARDS = TableSpec(
    "dwh_dim_cards", {"card_num": "string", "account_num": "string"}, key=("card_num",)
)
DIM_TERMINALS = TableSpec(
    "dwh_dim_terminals_hist",
    TERMINAL_COLUMNS | _VALIDITY_COLUMNS | {"deleted_flg": "boolean"},
    key=("terminal_id", "effective_from"),
    defaults=_EFFECTIVE_TO_DEFAULT | {"deleted_flg": "false"},
)
FACT_TRANSACTIONS = TableSpec(
    "dwh_fact_transactions",
    TRANSACTION_COLUMNS | {"create_dt": "date", "transaction_day": "date"},
    key=("transaction_id",),
    defaults={"transaction_day": "transaction_date"},
    partition_by="transaction_day",
    sort_by=("card_num",),
)
FACT_BLACKLIST = TableSpec(
    "dwh_fact_passport_blacklist",
    BLACKLIST_COLUMNS | _VALIDITY_COLUMNS,
    key=("passport", "entry_dt"),
    defaults=_EFFECTIVE_TO_DEFAULT,
)

FRAUD_REPORT = TableSpec(
    "rep_fraud",
    {"id": "bigint"} | HIT_KEY_COLUMNS | REPORT_COLUMNS | {"report_dt": "date"},
    key=("id",),
    partition_by="report_dt",
    cluster_by="passport",
)
UNREPORTABLE_HITS = TableSpec(
    "rep_fraud_quarantine", HIT_KEY_COLUMNS | REPORT_COLUMNS | {"reason": "string"}
)
REVIEW_QUEUE = TableSpec(
    "rep_review_queue",
    {
        "run_date": "date",
        "queue_rank": "int",
        "transaction_id": "string",
        "fraud_score": "double",
    },
    key=("transaction_id",),
)

LOAD_LEDGER = TableSpec(
    "meta_load_files",
    {
        "id": "bigint",
        "file_name": "string",
        "file_date": "date",
        "load_dt": "timestamp_ntz",
        "processed_flg": "boolean",
        "backup_path": "string",
    },
    key=("id",),
    defaults={
        "load_dt": "localtimestamp()",
        "processed_flg": "false",
        "backup_path": "NULL",
    },
    cluster_by="file_name",
)
FILE_OUTCOMES = TableSpec(
    "meta_file_outcomes",
    {
        "file_path": "string",
        "feed": "string",
        "file_date": "date",
        "loaded": "boolean",
        "row_count": "bigint",
        "reason": "string",
        **FILE_STATE_COLUMNS,
    },
    cluster_by="file_path",
)
VIOLATIONS = TableSpec(
    "meta_violations",
    dict.fromkeys(
        ("table_name", "column_name", "violation", "key_value", "record"), "string"
    ),
)

INPUT_TABLES = (
    STG_TRANSACTIONS,
    STG_TERMINAL_SNAPSHOTS,
    STG_BLACKLIST,
    STG_CLIENTS,
    STG_ACCOUNTS,
    STG_CARDS,
)
WAREHOUSE_TABLES = (
    DIM_CLIENTS,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_TERMINALS,
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
)
MAIN_TABLES = (
    *INPUT_TABLES,
    STG_TERMINALS,
    *WAREHOUSE_TABLES,
    FRAUD_REPORT,
    LOAD_LEDGER,
)
FINDING_TABLES = (
    FILE_OUTCOMES,
    VIOLATIONS,
    UNREPORTABLE_HITS,
    REVIEW_QUEUE,
    *(spec.quarantine for spec in INPUT_TABLES),
    *(spec.overlong for spec in INPUT_TABLES),
)
