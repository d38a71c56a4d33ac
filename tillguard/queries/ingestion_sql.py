"""SQL for the staging queries that do not require parsing file contents."""

from tillguard.schemas import STG_ACCOUNTS, STG_CARDS, STG_CLIENTS

SOURCE_CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count FROM {source}"""
    for source, spec in (
        ("bank_clients", STG_CLIENTS),
        ("bank_accounts", STG_ACCOUNTS),
        ("bank_cards", STG_CARDS),
    )
    for column in spec.names
)

FILE_QUEUE = r"""
    WITH named AS (
        SELECT file_path, octet_length(file_bytes) AS size_bytes, split_part(file_path, '/', -1) AS base_name
        FROM feed_files),
    dated AS (
        SELECT *, CASE WHEN base_name SIMILAR TO 'transactions_\d{8}\.txt|(terminals|passport_blacklist)_\d{8}\.xlsx'
                        AND base_name NOT LIKE '%0000.%'
                       THEN try_strptime(regexp_extract(base_name, '\d{8}'), '%d%m%Y')::DATE END AS file_date
        FROM named),
    judged AS (
        SELECT file_path, size_bytes,
               CASE WHEN file_date IS NOT NULL THEN regexp_replace(base_name, '_[^_]*$', '') END AS feed, file_date,
               CASE WHEN file_date IS NULL THEN 'ignored'
                    WHEN file_path IN (SELECT file_name FROM load_ledger WHERE processed_flg) THEN 'processed'
                    WHEN file_path IN (SELECT file_name FROM load_ledger) THEN 'retry' ELSE 'new' END AS status
        FROM dated)
    SELECT *, CASE WHEN status IN ('new', 'retry') THEN row_number() OVER (
                  PARTITION BY regexp_replace(file_path, '[^/]*$', ''), feed, status IN ('new', 'retry')
                  ORDER BY file_date) END::INTEGER AS load_order
    FROM judged"""
