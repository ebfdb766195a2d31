-- Each delivered export file with a period suffix and its latest delivery.
WITH named AS (
    SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base
    FROM export_files
),
files AS (
    SELECT file_name, base,
           max(delivered_at) AS delivered_at,
           count(*) AS delivery_count,
           arg_max(sha256, delivered_at) AS current_sha256,
           arg_max(byte_size, delivered_at) AS byte_size
    FROM named
    GROUP BY file_name, base
)
SELECT file_name,
       regexp_replace(base, '_(\d{4})_(0[1-9]|1[0-2])\.csv$', '') AS table_name,
       make_date(CAST(regexp_extract(base, '_(\d{4})_(0[1-9]|1[0-2])\.csv$', 1) AS INTEGER),
                 CAST(regexp_extract(base, '_(\d{4})_(0[1-9]|1[0-2])\.csv$', 2) AS INTEGER), 1) AS period_start,
       delivered_at,
       CAST(delivery_count AS INTEGER) AS delivery_count,
       current_sha256,
       byte_size
FROM files
WHERE regexp_matches(base, '_(\d{4})_(0[1-9]|1[0-2])\.csv$')
