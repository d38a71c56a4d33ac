"""SQL for the expected contents of the streaming output tables once all input is processed."""

from tillguard.queries.inputs_sql import DECLINES, OWNERS, TIMELINE_FACTS
from tillguard.queries.rules_sql import (
    BAD_PASSPORT_FLAGS,
    CITY_CHANGES,
    EXPIRED_CONTRACT_FLAGS,
    PROBING_CHAINS,
)

DOCUMENT_ALERTS = f"""
    SELECT transaction_id, 'passport_expired' AS reason, event_dt, client_id FROM ({BAD_PASSPORT_FLAGS}) WHERE expired
    UNION ALL SELECT transaction_id, 'contract_invalid', event_dt, client_id FROM ({EXPIRED_CONTRACT_FLAGS})"""

BLACKLIST_ALERTS = f"""
    SELECT DISTINCT transaction_id, transaction_date AS event_dt, client_id, passport
    FROM ({TIMELINE_FACTS}) JOIN ({OWNERS}) USING (card_num) JOIN passport_blacklist USING (passport)
    WHERE entry_dt <= event_day"""

CITY_ALERTS = f"SELECT transaction_id, card_num, event_dt, city FROM ({CITY_CHANGES})"

PROBING_ALERTS = (
    f"SELECT transaction_id, card_num, event_dt, final_amount FROM ({PROBING_CHAINS})"
)

BUSY_PERIODS = f"""
    SELECT card_num, time_bucket(INTERVAL 5 MINUTE, transaction_date) - to_minutes(minutes_back) AS window_start,
           count(*) AS operations, {DECLINES}
    FROM (SELECT *, unnest([0, 5, 10, 15]) AS minutes_back FROM ({TIMELINE_FACTS}))
    GROUP BY card_num, window_start HAVING count(*) > 3"""

DECLINE_RATES = f"""
    SELECT terminal, transaction_date::DATE AS event_day, count(*) AS messages, {DECLINES},
           declines / messages AS decline_share, max(transaction_date) AS last_seen
    FROM card_transactions WHERE terminal IS NOT NULL AND transaction_date IS NOT NULL GROUP BY terminal, event_day"""
