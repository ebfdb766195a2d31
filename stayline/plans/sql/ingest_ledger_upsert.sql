-- The next ingest ledger: current hashes, with vanished files kept.
WITH latest AS (
    SELECT file_name, arg_max(sha256, delivered_at) AS new_hash
    FROM export_files
    GROUP BY file_name
)
SELECT coalesce(l.file_name, g.file_name) AS file_name,
       coalesce(l.new_hash, g.file_hash) AS file_hash,
       (l.new_hash IS NOT NULL AND (g.file_hash IS NULL OR l.new_hash <> g.file_hash)) AS changed
FROM latest l
FULL OUTER JOIN ingest_ledger g ON g.file_name = l.file_name
