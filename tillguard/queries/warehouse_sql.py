"""SQL for the expected results of the warehouse loads."""

from tillguard.queries.inputs_sql import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    FEED_COLUMNS,
    FIRST_DELIVERY_FACTS,
    OPEN_END,
    SNAPSHOT_ROWS,
    UNIQUE_FACTS,
)

CLIENT_DIMENSION = f"SELECT * EXCLUDE (create_dt, update_dt) FROM ({CLIENTS})"
ACCOUNT_DIMENSION = f"SELECT account AS account_num, client, valid_to FROM ({ACCOUNTS})"
CARD_DIMENSION = f"SELECT card_num, account AS account_num FROM ({CARDS})"

FIRST_SEEN_HISTORY = f"""
    SELECT terminal_id, terminal_type, terminal_city, terminal_address,
           file_date AS effective_from, {OPEN_END} AS effective_to, false AS deleted_flg
    FROM ({SNAPSHOT_ROWS}) QUALIFY file_date = min(file_date) OVER (PARTITION BY terminal_id)"""

# One row per terminal and snapshot date since it first appeared, with its current and previous attributes.
TERMINAL_STATES = f"""
    SELECT terminal_id, file_date, listing, lag(listing) OVER by_day AS listing_before, row_number() OVER by_day AS nth
    FROM (SELECT t.terminal_id, d.file_date
          FROM ({FIRST_SEEN_HISTORY}) t
          JOIN (SELECT DISTINCT file_date FROM terminal_snapshots) d ON d.file_date >= t.effective_from)
    LEFT JOIN (SELECT terminal_id, file_date, [terminal_type, terminal_city, terminal_address] AS listing
               FROM ({SNAPSHOT_ROWS})) USING (terminal_id, file_date)
    WINDOW by_day AS (PARTITION BY terminal_id ORDER BY file_date)"""

FULL_HISTORY = f"""
    SELECT terminal_id, coalesce(listing, listing_before)[1] AS terminal_type,
           coalesce(listing, listing_before)[2] AS terminal_city,
           coalesce(listing, listing_before)[3] AS terminal_address,
           file_date AS effective_from,
           lead(file_date, 1, {OPEN_END}) OVER (PARTITION BY terminal_id ORDER BY file_date) AS effective_to,
           listing IS NULL AS deleted_flg
    FROM ({TERMINAL_STATES}) WHERE listing IS DISTINCT FROM listing_before"""

MERGED_VERSIONS = f"""
    SELECT * EXCLUDE (newest), CASE WHEN effective_from = newest THEN 'opened' ELSE 'closed' END AS merge_action
    FROM (SELECT *, (SELECT max(file_date) FROM terminal_snapshots) AS newest FROM ({FULL_HISTORY}))
    WHERE newest IN (effective_from, effective_to)"""

TERMINALS_IN_SERVICE = f"""
    SELECT * EXCLUDE (deleted_flg), effective_to = {OPEN_END} AS is_current FROM ({FULL_HISTORY})
    WHERE NOT deleted_flg AND effective_from <= DATE '2024-03-17' AND DATE '2024-03-17' < effective_to"""

LATEST_SNAPSHOT = f"SELECT * FROM ({SNAPSHOT_ROWS}) WHERE file_date = (SELECT max(file_date) FROM terminal_snapshots)"

FIRST_DELIVERY_FACT_TABLE = (
    f"SELECT {FEED_COLUMNS}, file_date AS create_dt FROM ({FIRST_DELIVERY_FACTS})"
)
UNIQUE_FACT_TABLE = (
    f"SELECT {FEED_COLUMNS}, file_date AS create_dt FROM ({UNIQUE_FACTS})"
)

BLACKLIST_FACT_TABLE = f"""
    SELECT passport, entry_dt, min(file_date) AS effective_from, {OPEN_END} AS effective_to
    FROM passport_blacklist WHERE passport IS NOT NULL GROUP BY passport, entry_dt"""

WAREHOUSE_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {source_table}) AS staged_rows,
               (SELECT count(*) FROM ({target_sql})) AS stored_rows"""
    for table, source_table, target_sql in (
        ("dwh_dim_clients", "bank_clients", CLIENT_DIMENSION),
        ("dwh_dim_accounts", "bank_accounts", ACCOUNT_DIMENSION),
        ("dwh_dim_cards", "bank_cards", CARD_DIMENSION),
        ("dwh_dim_terminals_hist", "terminal_snapshots", FIRST_SEEN_HISTORY),
        ("dwh_fact_transactions", "card_transactions", FIRST_DELIVERY_FACT_TABLE),
        ("dwh_fact_passport_blacklist", "passport_blacklist", BLACKLIST_FACT_TABLE),
    )
)

_INVALID_SOURCE_ROWS = " UNION ALL ".join(
    f"""SELECT '{table}', CASE WHEN {key} IS NULL THEN 'null_key' ELSE 'repeated_key' END
        FROM {source_table} ANTI JOIN ({valid_rows_sql}) USING ({key})"""
    for table, source_table, key, valid_rows_sql in (
        ("stg_clients", "bank_clients", "client_id", CLIENTS),
        ("stg_accounts", "bank_accounts", "account", ACCOUNTS),
        ("stg_cards", "bank_cards", "card_num", CARDS),
    )
)
QUARANTINE_COUNTS = f"""
    SELECT table_name, reason, count(*) AS row_count
    FROM ({_INVALID_SOURCE_ROWS}
          UNION ALL SELECT 'stg_passport_blacklist', 'null_key' FROM passport_blacklist WHERE passport IS NULL
          UNION ALL
          SELECT 'stg_terminal_snapshots', CASE WHEN terminal_id IS NULL THEN 'null_key' ELSE 'repeated_key' END
          FROM terminal_snapshots
          QUALIFY terminal_id IS NULL OR row_number() OVER (PARTITION BY terminal_id, file_date) > 1
          UNION ALL
          SELECT 'stg_transactions', CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'conflicting_repeat' END
          FROM (SELECT *, json_array({FEED_COLUMNS}) AS content FROM card_transactions)
          ANTI JOIN (SELECT json_array({FEED_COLUMNS}) AS content FROM ({UNIQUE_FACTS})) USING (content)
         ) AS rejected(table_name, reason)
    GROUP BY ALL"""

# Per table: the unique key columns and the maximum length of each string column.
_CONSTRAINTS = {
    "card_transactions": (
        ("transaction_id", "file_date"),
        {
            "transaction_id": 150,
            "amount": 50,
            "card_num": 50,
            "oper_type": 150,
            "oper_result": 150,
            "terminal": 150,
        },
    ),
    "terminal_snapshots": (
        ("terminal_id", "file_date"),
        {
            "terminal_id": 150,
            "terminal_type": 150,
            "terminal_city": 150,
            "terminal_address": 250,
        },
    ),
    "passport_blacklist": (("passport", "entry_dt", "file_date"), {"passport": 50}),
    "bank_clients": (
        ("client_id",),
        {
            "client_id": 50,
            "last_name": 150,
            "first_name": 150,
            "patronymic": 150,
            "passport_num": 50,
            "phone": 50,
        },
    ),
    "bank_accounts": (("account",), {"account": 150, "client": 50}),
    "bank_cards": (("card_num",), {"card_num": 50, "account": 150}),
}
_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}', '{key_columns[0]}', CASE WHEN {key_columns[0]} IS NULL THEN 'null_key' ELSE 'repeated_key' END, {key_columns[0]}
        FROM {table} QUALIFY {key_columns[0]} IS NULL OR count(*) OVER (PARTITION BY {", ".join(key_columns)}) > 1"""
    for table, (key_columns, _) in _CONSTRAINTS.items()
)
_WIDTH_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', 'too_long', {key_columns[0]} FROM {table} WHERE length({column}) > {max_length}"
    for table, (key_columns, max_lengths) in _CONSTRAINTS.items()
    for column, max_length in max_lengths.items()
)
VIOLATION_COUNTS = f"""
    SELECT table_name, column_name, violation, key_value, count(*) AS row_count
    FROM ({_KEY_VIOLATIONS} UNION ALL {_WIDTH_VIOLATIONS} UNION ALL
          SELECT 'card_transactions', 'amount', 'bad_amount', transaction_id FROM card_transactions
          WHERE NOT regexp_full_match(trim(amount, ' '), '[+-]?[0-9]{{1,15}}([.,][0-9]+)?')
         ) AS found(table_name, column_name, violation, key_value)
    GROUP BY ALL"""
