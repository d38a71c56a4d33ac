"""SQL for data quality checks on feed deliveries."""

from tillguard.queries.inputs_sql import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    LOCATED_FACTS,
    SUCCESS_AMOUNT,
    UNIQUE_FACTS,
)
from tillguard.queries.warehouse_sql import TERMINAL_STATES

TERMINAL_CHANGES = f"""
    SELECT file_date, count(*) FILTER (nth = 1) AS new_count,
           count(listing) FILTER (nth > 1 AND listing_before IS NULL) AS returned_count,
           count(listing) FILTER (
               listing_before IS NOT NULL AND listing IS DISTINCT FROM listing_before) AS changed_count,
           count(listing) FILTER (listing IS NOT DISTINCT FROM listing_before) AS unchanged_count,
           count(listing_before) FILTER (listing IS NULL) AS deleted_count
    FROM (SELECT DISTINCT file_date FROM terminal_snapshots) LEFT JOIN ({TERMINAL_STATES}) USING (file_date)
    GROUP BY file_date"""

LOAD_COUNTS = """
    SELECT feed, file_date, count(*) AS staged_rows, count(*) FILTER (has_key AND is_first) AS inserted_rows,
           count(*) FILTER (has_key AND NOT is_first) AS skipped_rows, count(*) FILTER (NOT has_key) AS rejected_rows
    FROM (SELECT 'transactions' AS feed, file_date, transaction_id IS NOT NULL AS has_key,
                 rank() OVER (PARTITION BY transaction_id ORDER BY file_date) = 1 AS is_first
          FROM card_transactions
          UNION ALL
          SELECT 'passport_blacklist', file_date, passport IS NOT NULL,
                 row_number() OVER (PARTITION BY passport, entry_dt ORDER BY file_date) = 1
          FROM passport_blacklist)
    GROUP BY feed, file_date"""

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{fk_name}' AS link_name, r.{column} AS missing_value, count(*) AS row_count FROM {table} r
        WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key} = r.{column}) GROUP BY r.{column}"""
    for fk_name, table, column, target, key in (
        ("transaction_card", "card_transactions", "card_num", "bank_cards", "card_num"),
        (
            "transaction_terminal",
            "card_transactions",
            "terminal",
            "terminal_snapshots",
            "terminal_id",
        ),
        ("card_account", "bank_cards", "account", "bank_accounts", "account"),
        ("account_client", "bank_accounts", "client", "bank_clients", "client_id"),
    )
)

BLIND_SPOTS = f"""
    SELECT file_date,
           CASE WHEN transaction_date IS NULL THEN 'no_time' WHEN k.card_num IS NULL THEN 'no_card'
                WHEN a.account IS NULL THEN 'no_account' WHEN c.client_id IS NULL THEN 'no_client'
                WHEN passport_num IS NULL THEN 'no_passport' WHEN city IS NULL THEN 'no_city' END AS gap,
           count(*) AS operations, {SUCCESS_AMOUNT}
    FROM ({LOCATED_FACTS}) f LEFT JOIN ({CARDS}) k ON k.card_num = f.card_num
    LEFT JOIN ({ACCOUNTS}) a ON a.account = k.account LEFT JOIN ({CLIENTS}) c ON c.client_id = a.client
    GROUP BY file_date, gap HAVING gap IS NOT NULL"""

_DETAILS = (
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
)
_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _DETAILS
)
REDELIVERIES = f"""
    SELECT transaction_id, count(*) AS copies, count(DISTINCT struct_pack({", ".join(_DETAILS)})) AS variants,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns,
           min(file_date) AS first_file_date, max(file_date) AS last_file_date
    FROM card_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""

ARRIVAL_PROFILE = f"""
    SELECT *, sum(operations) OVER (PARTITION BY event_day ORDER BY days_late)
              / sum(operations) OVER (PARTITION BY event_day) AS complete_share
    FROM (SELECT event_day, (file_date - event_day)::INTEGER AS days_late, count(*) AS operations
          FROM ({UNIQUE_FACTS}) WHERE event_day IS NOT NULL GROUP BY ALL)"""

MISSING_DAYS = """
    WITH attempts AS (SELECT *, regexp_replace(file_name, '_[^_]*$', '') AS series FROM load_ledger),
    expected AS (
        SELECT series, unnest((SELECT generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)
                               FROM load_ledger WHERE processed_flg))::DATE AS file_date
        FROM (SELECT DISTINCT series FROM attempts)),
    missed AS (
        SELECT series, file_date, count(id) AS failures FROM expected LEFT JOIN attempts USING (series, file_date)
        GROUP BY series, file_date HAVING count(*) FILTER (processed_flg) = 0)
    SELECT series, min(file_date) AS gap_start, max(file_date) AS gap_end, count(*)::INTEGER AS missing_days,
           sum(failures)::BIGINT AS failed_attempts
    FROM (SELECT *, file_date - row_number() OVER (PARTITION BY series ORDER BY file_date)::INTEGER AS island
          FROM missed)
    GROUP BY series, island"""
