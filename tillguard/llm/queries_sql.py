"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL, favouring readability over speed."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item, size, words[place : place + size - 1] AS phrase
        FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)),
    places AS (
        SELECT doc_id, place,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
    occurrences AS (
        SELECT doc_id, item, place, size
        FROM (SELECT doc_id, place, size, ahead[1 : size] AS phrase FROM places, (SELECT DISTINCT size FROM windows))
        JOIN windows USING (size, phrase)),
    runs AS (
        SELECT doc_id, count(*) AS size
        FROM (SELECT doc_id, hit - row_number() OVER (PARTITION BY doc_id ORDER BY hit) AS run
              FROM (SELECT DISTINCT doc_id, unnest(range(place, place + size)) AS hit FROM occurrences))
        GROUP BY doc_id, run)
    SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(len(found), 0) AS n_items,
           sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
           coalesce(20 * hits >= len(words), false) AS contaminated, coalesce(longest, 0) AS longest_span
    FROM docs
    LEFT JOIN (SELECT doc_id, sum(size)::BIGINT AS hits, max(size) AS longest FROM runs GROUP BY ALL) USING (doc_id)
    LEFT JOIN (SELECT doc_id, list_sort(list_distinct(list(item))) AS found FROM occurrences GROUP BY doc_id)
    USING (doc_id)"""
