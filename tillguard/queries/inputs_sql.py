"""SQL for the derived tables shared across queries. Favours readability over performance."""

FEED_COLUMNS = "transaction_id, transaction_date, amount, card_num, oper_type, oper_result, terminal"
OPEN_END = "DATE '5999-12-31'"

AMOUNT_VALUE = r"""
    CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?[0-9]{1,15}([.,][0-9]+)?')
         THEN round(regexp_extract(replace(trim(amount, ' '), ',', '.'), '^[^.]*(\.[0-9]{1,3})?')::DECIMAL(19, 3), 2)
    END::DECIMAL(18, 2)"""

EXACT_AMOUNT = """
    CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?[0-9]{1,15}([.,][0-9]{1,18})?')
         THEN replace(trim(amount, ' '), ',', '.')::DECIMAL(33, 18) END"""

SUCCESS_AMOUNT = "coalesce(sum(amount_value) FILTER (oper_result = 'SUCCESS'), 0)::DECIMAL(28, 2) AS success_amount"
DECLINES = "count(*) FILTER (oper_result = 'FAILURE') AS declines"

UNIQUE_FACTS = f"""
    SELECT {FEED_COLUMNS}, file_date, transaction_date::DATE AS event_day, {AMOUNT_VALUE} AS amount_value
    FROM card_transactions WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY file_date, transaction_date NULLS LAST, amount NULLS LAST, card_num NULLS LAST,
                 oper_type NULLS LAST, oper_result NULLS LAST, terminal NULLS LAST) = 1"""

FIRST_DELIVERY_FACTS = f"""
    SELECT {FEED_COLUMNS}, file_date, transaction_date::DATE AS event_day
    FROM card_transactions WHERE transaction_id IS NOT NULL
    QUALIFY file_date = min(file_date) OVER (PARTITION BY transaction_id)"""

TIMELINE_FACTS = f"SELECT * FROM ({UNIQUE_FACTS}) WHERE card_num IS NOT NULL AND transaction_date IS NOT NULL"
CARD_ORDER = "PARTITION BY card_num ORDER BY transaction_date, transaction_id"

_NON_CONFLICTING_ROWS = """
    SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY {key}) = 1"""
CLIENTS = _NON_CONFLICTING_ROWS.format(table="bank_clients", key="client_id")
ACCOUNTS = _NON_CONFLICTING_ROWS.format(table="bank_accounts", key="account")
CARDS = _NON_CONFLICTING_ROWS.format(table="bank_cards", key="card_num")

OWNERS = f"""
    SELECT k.card_num, a.account AS account_num, a.valid_to, c.client_id, c.passport_num AS passport, c.phone,
           c.passport_valid_to, c.last_name || ' ' || c.first_name || ' ' || coalesce(c.patronymic, '') AS fio
    FROM ({CARDS}) k JOIN ({ACCOUNTS}) a ON a.account = k.account JOIN ({CLIENTS}) c ON c.client_id = a.client"""

SNAPSHOT_ROWS = """
    SELECT * FROM terminal_snapshots WHERE terminal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY terminal_id, file_date
        ORDER BY terminal_city NULLS LAST, terminal_type NULLS LAST, terminal_address NULLS LAST) = 1"""

LOCATED_FACTS = f"""
    SELECT f.*, s.terminal_id, s.terminal_type, s.terminal_city AS city, s.terminal_address
    FROM (SELECT *, (SELECT max(t.file_date) FROM terminal_snapshots t WHERE t.file_date <= u.event_day) AS snapshot_day
          FROM ({UNIQUE_FACTS}) u) f
    LEFT JOIN ({SNAPSHOT_ROWS}) s ON s.terminal_id = f.terminal AND s.file_date = f.snapshot_day"""

VERDICTS = """
    SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM fraud_reviews
    WHERE transaction_id IS NOT NULL AND is_fraud IS NOT NULL GROUP BY transaction_id"""

CONFIRMED_IDS = "SELECT transaction_id FROM fraud_reviews WHERE is_fraud"
