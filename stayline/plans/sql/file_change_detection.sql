-- Each delivered file classed against the previous ledger.
WITH latest AS (
    SELECT file_name,
           arg_max(sha256, delivered_at) AS current_hash,
           arg_max(table_name, delivered_at) AS listed_table
    FROM export_files
    GROUP BY file_name
)
SELECT l.file_name,
       coalesce(CASE WHEN regexp_matches(regexp_extract(l.file_name, '([^/]*)$', 1), '_(\d{4})_(0[1-9]|1[0-2])\.csv$')
                     THEN regexp_replace(regexp_extract(l.file_name, '([^/]*)$', 1), '_(\d{4})_(0[1-9]|1[0-2])\.csv$', '') END,
                l.listed_table) AS table_name,
       CASE WHEN g.file_hash IS NULL THEN 'new'
            WHEN g.file_hash <> l.current_hash THEN 'updated'
            ELSE 'unchanged' END AS status,
       l.current_hash,
       g.file_hash AS previous_hash
FROM latest l
LEFT JOIN ingest_ledger g ON g.file_name = l.file_name
