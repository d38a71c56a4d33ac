"""SQL for the fraud rules and reports. Report queries omit the surrogate IDs, whose values are arbitrary."""

from tillguard.queries.inputs_sql import (
    ACCOUNTS,
    CARD_ORDER,
    EXACT_AMOUNT,
    FIRST_DELIVERY_FACTS,
    LOCATED_FACTS,
    OWNERS,
    TIMELINE_FACTS,
)
from tillguard.queries.warehouse_sql import FIRST_SEEN_HISTORY
from tillguard.rules.definitions import EVENT_TYPES

_LABEL = (
    "CASE rule_code "
    + " ".join(f"WHEN '{code}' THEN '{label}'" for code, label in EVENT_TYPES.items())
    + " END"
)
_IS_BLACKLISTED = "EXISTS (SELECT 1 FROM passport_blacklist b WHERE b.passport = o.passport AND b.entry_dt <= f.event_day)"


def _coded_rows(
    rule_code: str, facts_sql: str, condition: str, quantifier: str = "DISTINCT"
) -> str:
    return f"""
        SELECT {quantifier} f.transaction_date AS event_dt, o.passport, o.fio, o.phone,
               '{EVENT_TYPES[rule_code]}' AS event_type, DATE '2024-03-29' AS report_dt
        FROM ({facts_sql}) f JOIN ({OWNERS}) o USING (card_num)
        WHERE f.transaction_date IS NOT NULL AND o.passport IS NOT NULL AND {condition}"""


def restrict_to_delivered_by(cutoff_date: str, query: str) -> str:
    """Rewrite the query to read only feed rows delivered on or before ``cutoff_date``."""
    feeds = ("card_transactions", "terminal_snapshots", "passport_blacklist")
    for feed in feeds:
        query = query.replace(
            f"FROM {feed}",
            f"FROM (SELECT * FROM {feed} WHERE file_date <= DATE '{cutoff_date}')",
        )
    return query


BLACKLISTED_PASSPORT_ROWS = _coded_rows(
    "passport", FIRST_DELIVERY_FACTS, _IS_BLACKLISTED
)

INVALID_CONTRACT_ROWS = _coded_rows(
    "contract",
    FIRST_DELIVERY_FACTS,
    f"""EXISTS (SELECT 1 FROM ({ACCOUNTS}) a
                WHERE a.client = o.client_id AND (a.valid_to IS NULL OR a.valid_to < f.event_day))""",
)

DIFFERENT_CITIES_ROWS = _coded_rows(
    "city",
    f"""WITH uses AS (
            SELECT card_num, transaction_date, event_day, terminal_city
            FROM ({FIRST_DELIVERY_FACTS})
            JOIN ({FIRST_SEEN_HISTORY}) ON terminal = terminal_id AND event_day >= effective_from)
        SELECT b.* FROM (SELECT *, unnest([event_day, event_day + 1]) AS partner_day FROM uses) a
        JOIN uses b ON a.card_num = b.card_num AND a.partner_day = b.event_day AND a.terminal_city <> b.terminal_city
         AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 1 HOUR""",
    "true",
    quantifier="ALL",
)

AMOUNT_PROBING_ROWS = _coded_rows(
    "probing",
    f"""SELECT *, lag(oper_result) OVER w AS result_before, lag(exact_amount) OVER w AS amount_before,
               lag(transaction_date) OVER w AS time_before
        FROM (SELECT *, {EXACT_AMOUNT} AS exact_amount FROM ({FIRST_DELIVERY_FACTS}))
        WINDOW w AS (
            PARTITION BY card_num
            ORDER BY transaction_date NULLS LAST, transaction_id, amount NULLS LAST, oper_result NULLS LAST)""",
    """oper_result = 'SUCCESS' AND result_before = 'FAILURE' AND exact_amount < amount_before
       AND transaction_date <= time_before + INTERVAL 20 MINUTE""",
)

_CODED_RULES = {
    "passport": BLACKLISTED_PASSPORT_ROWS,
    "contract": INVALID_CONTRACT_ROWS,
    "city": DIFFERENT_CITIES_ROWS,
    "probing": AMOUNT_PROBING_ROWS,
}
CODED_REPORT = " UNION ALL ".join(f"({rule_sql})" for rule_sql in _CODED_RULES.values())

CODED_HIT_COUNTS = " UNION ALL ".join(
    f"SELECT '{code}' AS rule_code, count(*) AS hits FROM ({rule_sql})"
    for code, rule_sql in {**_CODED_RULES, "total": CODED_REPORT}.items()
)

BAD_PASSPORT_FLAGS = f"""
    SELECT * FROM (
        SELECT transaction_id, transaction_date AS event_dt, client_id, {_IS_BLACKLISTED} AS blacklisted,
               coalesce(passport_valid_to < event_day, false) AS expired
        FROM ({TIMELINE_FACTS}) f JOIN ({OWNERS}) o USING (card_num))
    WHERE blacklisted OR expired"""

EXPIRED_CONTRACT_FLAGS = f"""
    SELECT transaction_id, transaction_date AS event_dt, client_id, account_num, valid_to
    FROM ({TIMELINE_FACTS}) JOIN ({OWNERS}) USING (card_num) WHERE valid_to IS NULL OR valid_to < event_day"""

# Pairs of transactions on the same card in different cities, the second up to six hours later (same or next day).
NEARBY_CITY_PAIRS = f"""
    WITH uses AS ({LOCATED_FACTS})
    SELECT a.transaction_id AS earlier_id, b.transaction_id AS later_id, b.card_num, a.city AS earlier_city,
           b.city AS later_city, b.transaction_date AS later_dt,
           (epoch_us(b.transaction_date) - epoch_us(a.transaction_date)) / 1e6 AS gap_seconds
    FROM (SELECT *, unnest([event_day, event_day + 1]) AS partner_day FROM uses) a
    JOIN uses b ON a.card_num = b.card_num AND a.partner_day = b.event_day AND a.city <> b.city
     AND b.transaction_date > a.transaction_date AND b.transaction_date <= a.transaction_date + INTERVAL 6 HOUR"""

CITY_CHANGES = f"""
    SELECT later_id AS transaction_id, card_num, later_dt AS event_dt, later_city AS city, count(*) AS earlier_count
    FROM ({NEARBY_CITY_PAIRS}) WHERE gap_seconds <= 3600 GROUP BY ALL"""

CITY_CHANGE_FLAGS = f"""
    SELECT transaction_id, event_dt, client_id, city, earlier_count
    FROM ({CITY_CHANGES}) JOIN ({OWNERS}) USING (card_num)"""

PROBING_CHAINS = f"""
    SELECT transaction_id, card_num, transaction_date AS event_dt, amount_value AS final_amount,
           lag(transaction_date, 3) OVER w AS first_dt, lag(amount_value, 3) OVER w AS first_amount
    FROM ({TIMELINE_FACTS}) WINDOW w AS ({CARD_ORDER})
    QUALIFY oper_result = 'SUCCESS' AND transaction_date <= first_dt + INTERVAL 20 MINUTE
        AND lag(oper_result, 1) OVER w = 'FAILURE' AND lag(amount_value, 1) OVER w > amount_value
        AND lag(oper_result, 2) OVER w = 'FAILURE' AND lag(amount_value, 2) OVER w > lag(amount_value, 1) OVER w
        AND lag(oper_result, 3) OVER w = 'FAILURE' AND lag(amount_value, 3) OVER w > lag(amount_value, 2) OVER w"""

PROBING_CHAIN_FLAGS = f"""
    SELECT transaction_id, event_dt, client_id, final_amount, first_dt, first_amount
    FROM ({PROBING_CHAINS}) JOIN ({OWNERS}) USING (card_num)"""

DOCUMENTED_HITS = " UNION ALL ".join(
    f"SELECT '{code}' AS rule_code, transaction_id, event_dt, client_id FROM ({flags_sql})"
    for code, flags_sql in (
        ("passport", BAD_PASSPORT_FLAGS),
        ("contract", EXPIRED_CONTRACT_FLAGS),
        ("city", CITY_CHANGE_FLAGS),
        ("probing", PROBING_CHAIN_FLAGS),
    )
)

REPORTABLE_HITS = f"""
    SELECT rule_code, transaction_id, event_dt, passport, fio, phone, {_LABEL} AS event_type
    FROM ({DOCUMENTED_HITS}) JOIN (SELECT DISTINCT client_id, passport, fio, phone FROM ({OWNERS})) USING (client_id)
    WHERE passport IS NOT NULL"""

DOCUMENTED_REPORT = f"SELECT *, DATE '2024-03-29' AS report_dt FROM ({REPORTABLE_HITS})"

_NIGHTLY_REPORTS = " UNION ALL ".join(
    f"SELECT *, DATE '{run_date}' AS report_dt FROM ({restrict_to_delivered_by(run_date, REPORTABLE_HITS)})"
    for run_date in ("2024-03-27", "2024-03-28", "2024-03-29")
)
INCREMENTAL_REPORT = f"""
    SELECT * FROM ({_NIGHTLY_REPORTS}) QUALIFY report_dt = min(report_dt) OVER (PARTITION BY rule_code, transaction_id)"""

HIT_CHANGES = f"""
    SELECT rule_code, transaction_id, change_type, event_dt, client_id
    FROM (SELECT *, 'withdrawn' AS change_type FROM ({restrict_to_delivered_by("2024-03-28", DOCUMENTED_HITS)})
          UNION ALL SELECT *, 'added' FROM ({DOCUMENTED_HITS}))
    QUALIFY count(*) OVER (PARTITION BY rule_code, transaction_id) = 1"""

PASSPORT_HISTORIES = f"""
    SELECT rule_code, transaction_id, event_dt, passport, fio, report_dt,
           row_number() OVER (PARTITION BY passport ORDER BY event_dt, transaction_id, rule_code) AS hit_number
    FROM ({DOCUMENTED_REPORT})
    WHERE passport IN (SELECT passport FROM passport_blacklist WHERE file_date BETWEEN '2024-03-01' AND '2024-03-29')"""
