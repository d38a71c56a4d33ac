"""SQL for the fraud desk's summaries."""

from tillguard.queries.inputs_sql import (
    CARD_ORDER,
    CONFIRMED_IDS,
    LOCATED_FACTS,
    OWNERS,
    TIMELINE_FACTS,
    SUCCESS_AMOUNT,
    UNIQUE_FACTS,
    VERDICTS,
)
from tillguard.queries.rules_sql import (
    CODED_REPORT,
    DOCUMENTED_HITS,
    DOCUMENTED_REPORT,
    NEARBY_CITY_PAIRS,
)

_RULES = "['passport', 'contract', 'city', 'probing']"
_RULES_PER_FACT = f"""
    SELECT transaction_id, client_id, list(rule_code) AS codes FROM ({DOCUMENTED_HITS}) GROUP BY ALL"""

DAILY_SUMMARY = f"""
    WITH facts AS (SELECT *, count(*) OVER (PARTITION BY event_day) AS day_facts FROM ({UNIQUE_FACTS}))
    SELECT event_day, rule_code, count(*) AS hits, count(DISTINCT client_id) AS clients, {SUCCESS_AMOUNT},
           count(*) / max(day_facts) AS hit_share
    FROM ({DOCUMENTED_HITS}) JOIN facts USING (transaction_id) GROUP BY event_day, rule_code"""

CLIENT_CASES = f"""
    SELECT client_id, count(*) FILTER (list_contains(codes, 'passport')) AS passport_hits,
           count(*) FILTER (list_contains(codes, 'contract')) AS contract_hits,
           count(*) FILTER (list_contains(codes, 'city')) AS city_hits,
           count(*) FILTER (list_contains(codes, 'probing')) AS probing_hits,
           count(*) AS flagged_transactions, count(DISTINCT card_num) AS cards,
           min(transaction_date) AS first_event_dt, max(transaction_date) AS last_event_dt, {SUCCESS_AMOUNT}
    FROM ({_RULES_PER_FACT}) JOIN ({UNIQUE_FACTS}) USING (transaction_id) GROUP BY client_id"""

RULE_OVERLAP = f"""
    SELECT rule_a, rule_b, count(*) FILTER (list_contains(codes, rule_b)) AS shared_hits,
           count(*) FILTER (list_sort(codes) = list_sort(list_distinct([rule_a, rule_b]))) AS exclusive_hits,
           shared_hits / nullif(count(codes), 0) AS overlap_share
    FROM (SELECT rule_a, unnest({_RULES}) AS rule_b FROM (SELECT unnest({_RULES}) AS rule_a))
    LEFT JOIN (SELECT codes, unnest(codes) AS rule_a FROM ({_RULES_PER_FACT})) USING (rule_a)
    GROUP BY rule_a, rule_b"""

RISKIEST_TERMINALS = f"""
    SELECT *, row_number() OVER (
                  PARTITION BY city ORDER BY flagged_share DESC, operations DESC, terminal)::INTEGER AS risk_rank
    FROM (SELECT city, terminal, count(*) AS operations, count(codes) AS flagged, flagged / operations AS flagged_share
          FROM ({LOCATED_FACTS}) LEFT JOIN ({_RULES_PER_FACT}) USING (transaction_id)
          WHERE city IS NOT NULL GROUP BY city, terminal)
    WHERE operations >= 20 AND flagged > 0 QUALIFY risk_rank <= 10"""

PRECISION_AND_RECALL = f"""
    WITH labelled AS (SELECT transaction_id, is_fraud FROM ({UNIQUE_FACTS}) JOIN ({VERDICTS}) USING (transaction_id))
    SELECT *, true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
           true_hits / nullif(true_hits + missed, 0) AS hit_recall
    FROM (SELECT rule_code, count(transaction_id) AS flagged, count(*) FILTER (is_fraud) AS true_hits,
                 count(*) FILTER (NOT is_fraud) AS false_hits,
                 (SELECT count(*) FROM labelled WHERE is_fraud) - count(*) FILTER (is_fraud) AS missed
          FROM (SELECT unnest({_RULES} || ['any']) AS rule_code)
          LEFT JOIN (SELECT transaction_id, unnest(codes || ['any']) AS rule_code FROM ({_RULES_PER_FACT}))
               USING (rule_code)
          LEFT JOIN labelled USING (transaction_id)
          GROUP BY rule_code)"""

REPORT_DIFFERENCE = f"""
    SELECT event_type, passport, event_dt, coalesce(c.n, 0) AS coded_rows, coalesce(d.n, 0) AS documented_rows
    FROM (SELECT event_type, passport, event_dt, count(*) AS n FROM ({CODED_REPORT}) GROUP BY ALL) c
    FULL JOIN (SELECT event_type, passport, event_dt, count(*) AS n FROM ({DOCUMENTED_REPORT}) GROUP BY ALL) d
         USING (event_type, passport, event_dt)
    WHERE c.n IS DISTINCT FROM d.n"""

CITY_WINDOW_SWEEP = f"""
    SELECT window_minutes, count(later_id) AS pairs, count(DISTINCT later_id) AS flagged,
           count(DISTINCT card_num) AS cards
    FROM (SELECT unnest([10, 30, 60, 120, 360]) AS window_minutes)
    LEFT JOIN ({NEARBY_CITY_PAIRS}) ON gap_seconds <= window_minutes * 60
    GROUP BY window_minutes"""

_CHAIN_ENDS = " UNION ALL ".join(
    f"""SELECT {length} AS found_length, card_num, transaction_date,
               lag(transaction_date, {length - 1}) OVER w AS first_dt
        FROM steps WINDOW w AS ({CARD_ORDER})
        QUALIFY oper_result = 'SUCCESS'
            AND count(*) FILTER (steps_down) OVER ({CARD_ORDER} ROWS {length - 2} PRECEDING) = {length - 1}"""
    for length in (2, 3, 4, 5)
)
PROBING_THRESHOLD_SWEEP = f"""
    WITH steps AS (
        SELECT *, lag(oper_result) OVER w = 'FAILURE' AND lag(amount_value) OVER w > amount_value AS steps_down
        FROM ({TIMELINE_FACTS}) WINDOW w AS ({CARD_ORDER}))
    SELECT chain_length, window_minutes, count(card_num) AS flagged, count(DISTINCT card_num) AS cards
    FROM (SELECT *, unnest([5, 10, 20, 60]) AS window_minutes FROM (SELECT unnest([2, 3, 4, 5]) AS chain_length))
    LEFT JOIN ({_CHAIN_ENDS})
         ON found_length = chain_length AND transaction_date <= first_dt + to_minutes(window_minutes)
    GROUP BY chain_length, window_minutes"""

CARDS_TO_BLOCK = f"""
    SELECT * FROM (
        SELECT card_num, account_num, client_id,
               EXISTS (SELECT 1 FROM passport_blacklist b
                       WHERE b.passport = o.passport AND b.entry_dt <= DATE '2024-03-30') AS blacklisted,
               coalesce(passport_valid_to < DATE '2024-03-30', false) AS passport_expired,
               valid_to IS NULL OR valid_to < DATE '2024-03-30' AS contract_invalid
        FROM ({OWNERS}) o)
    WHERE blacklisted OR passport_expired OR contract_invalid"""

BACKDATED_EXPOSURE = f"""
    SELECT client_id, count(*) AS operations, min(transaction_date) AS first_dt, max(transaction_date) AS last_dt,
           {SUCCESS_AMOUNT}
    FROM ({UNIQUE_FACTS}) f JOIN ({OWNERS}) o USING (card_num)
    WHERE f.event_day < (SELECT min(b.file_date) FROM passport_blacklist b
                         WHERE b.passport = o.passport AND b.entry_dt <= f.event_day)
    GROUP BY client_id"""

COMMON_POINTS_OF_PURCHASE = f"""
    SELECT terminal, count(DISTINCT card_num) AS cards,
           count(DISTINCT card_num) FILTER (
               transaction_date < first_fraud AND first_fraud <= transaction_date + INTERVAL 168 HOUR) AS victim_cards,
           victim_cards / cards AS victim_share
    FROM ({TIMELINE_FACTS})
    LEFT JOIN (SELECT card_num, min(transaction_date) AS first_fraud FROM ({TIMELINE_FACTS})
               WHERE transaction_id IN ({CONFIRMED_IDS}) GROUP BY card_num) USING (card_num)
    WHERE terminal IS NOT NULL GROUP BY terminal HAVING victim_cards >= 3"""
