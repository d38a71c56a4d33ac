"""SQL for enriched transactions and card usage patterns."""

from tillguard.queries.inputs_sql import (
    CARD_ORDER,
    DECLINES,
    LOCATED_FACTS,
    OWNERS,
    TIMELINE_FACTS,
    SUCCESS_AMOUNT,
    UNIQUE_FACTS,
)
from tillguard.queries.rules_sql import NEARBY_CITY_PAIRS

FACTS_WITH_OWNER = f"""
    SELECT transaction_id, transaction_date, amount_value, card_num, account_num, valid_to,
           client_id, fio, passport, phone
    FROM ({UNIQUE_FACTS}) JOIN ({OWNERS}) USING (card_num)"""

FACTS_WITH_TERMINAL = f"""
    SELECT transaction_id, transaction_date, terminal, terminal_type, city AS terminal_city, terminal_address
    FROM ({LOCATED_FACTS}) WHERE terminal_id IS NOT NULL"""

PREVIOUS_OPERATIONS = f"""
    SELECT transaction_id, card_num, transaction_date, amount_value, oper_result,
           lag(amount_value) OVER w AS prev_amount, lag(oper_result) OVER w AS prev_result,
           lag(transaction_date) OVER w AS prev_date,
           (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER w)) / 6e7 AS gap_minutes
    FROM ({TIMELINE_FACTS}) WINDOW w AS ({CARD_ORDER})"""

BURSTS = f"""
    SELECT transaction_id, card_num, transaction_date AS event_dt,
           count(*) OVER (PARTITION BY card_num ORDER BY transaction_date
                          RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW) AS operation_count
    FROM ({TIMELINE_FACTS}) QUALIFY operation_count > 3"""

SESSIONS = f"""
    WITH marked AS (
        SELECT *, transaction_date > lag(transaction_date) OVER ({CARD_ORDER}) + INTERVAL 20 MINUTE AS opens
        FROM ({TIMELINE_FACTS}))
    SELECT card_num, min(transaction_date) AS session_start, max(transaction_date) AS session_end,
           count(*) AS operations, {DECLINES}, count(DISTINCT terminal) AS terminals, {SUCCESS_AMOUNT}
    FROM (SELECT *, count(*) FILTER (opens) OVER ({CARD_ORDER}) AS nth FROM marked)
    GROUP BY card_num, nth HAVING count(*) > 1"""

DECLINE_RUNS = f"""
    WITH numbered AS (SELECT *, row_number() OVER ({CARD_ORDER}) AS nth FROM ({TIMELINE_FACTS})),
    runs AS (
        SELECT arg_min(transaction_id, nth) AS first_id, card_num, min(transaction_date) AS run_start,
               max(transaction_date) AS run_end, count(*) AS declines, max(nth) + 1 AS next_nth
        FROM (SELECT *, nth - row_number() OVER ({CARD_ORDER}) AS island FROM numbered WHERE oper_result = 'FAILURE')
        GROUP BY card_num, island HAVING count(*) >= 3)
    SELECT r.* EXCLUDE (next_nth), n.transaction_id AS next_id, n.oper_result AS next_result
    FROM runs r LEFT JOIN numbered n ON n.card_num = r.card_num AND n.nth = r.next_nth"""

CITY_PAIRS = f"SELECT * FROM ({NEARBY_CITY_PAIRS}) WHERE gap_seconds <= 3600"

TURNOVER_ROLLUP = f"""
    SELECT (grouping(event_day) + grouping(city) + grouping(oper_type))::INTEGER AS rollup_level,
           event_day, city, oper_type, count(*) AS operations, {DECLINES}, {SUCCESS_AMOUNT}
    FROM ({LOCATED_FACTS}) WHERE transaction_date IS NOT NULL
    GROUP BY ROLLUP (event_day, city, oper_type) HAVING count(*) > 0"""
