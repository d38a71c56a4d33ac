"""SQL for graph queries over clients, cards and terminals."""

from tillguard.queries.inputs_sql import CLIENTS, CONFIRMED_IDS

_IDENTITY_LINK_CTES = f"""
    clients AS ({CLIENTS}),
    documents AS (
        SELECT * FROM (SELECT client_id, 'passport' AS kind, passport_num AS document FROM clients
                       UNION ALL SELECT client_id, 'phone', nullif(phone, '+7 000 000-00-00') FROM clients)
        WHERE document <> ''),
    ties AS (
        SELECT a.client_id, b.client_id AS other FROM documents a JOIN documents b USING (kind, document)
        WHERE a.client_id <> b.client_id),
    reachable(client_id, other) AS (
        SELECT client_id, client_id FROM ties
        UNION SELECT r.client_id, t.other FROM reachable r JOIN ties t ON t.client_id = r.other),
    rings AS (SELECT client_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY client_id)"""

IDENTITY_RINGS = f"WITH RECURSIVE {_IDENTITY_LINK_CTES} SELECT * FROM rings"

LINK_DISTANCES = f"""
    WITH RECURSIVE {_IDENTITY_LINK_CTES},
    walks(client_id, hops, origin) AS (
        SELECT client_id, 0, client_id FROM clients WHERE passport_num IN (SELECT passport FROM passport_blacklist)
        UNION
        SELECT t.other, w.hops + 1, w.origin FROM walks w JOIN ties t USING (client_id) JOIN rings r USING (client_id)
        WHERE w.hops < r.ring_size)
    SELECT client_id, hops, origin AS nearest_listed FROM walks
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY hops, origin) = 1"""

_STEPS = ", ".join(f"""step_{step + 1} AS (
            SELECT n.node, n.links, 0.15 * n.score + 0.85 * sum(s.score / s.links) AS score
            FROM step_0 n JOIN arcs a ON a.node = n.node JOIN step_{step} s ON s.node = a.neighbour
            GROUP BY n.node, n.links, n.score)""" for step in range(10))
PROPAGATED_RISK = f"""
    WITH uses AS (
        SELECT ['card', card_num] AS card, ['terminal', terminal] AS place,
               coalesce(bool_or(transaction_id IN ({CONFIRMED_IDS})), false) AS confirmed
        FROM card_transactions WHERE card_num IS NOT NULL AND terminal IS NOT NULL GROUP BY card_num, terminal),
    arcs AS (
        SELECT card AS node, place AS neighbour, confirmed FROM uses UNION ALL SELECT place, card, false FROM uses),
    step_0 AS (SELECT node, count(*) AS links, bool_or(confirmed)::DOUBLE AS score FROM arcs GROUP BY node),
    {_STEPS}
    SELECT node[1] AS node_type, node[2] AS node_id, score FROM step_10"""
