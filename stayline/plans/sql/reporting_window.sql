-- The window spanned by the periods of all delivered file names.
WITH periods AS (
    SELECT DISTINCT make_date(
               CAST(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '_(\d{4})_(0[1-9]|1[0-2])\.csv$', 1) AS INTEGER),
               CAST(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '_(\d{4})_(0[1-9]|1[0-2])\.csv$', 2) AS INTEGER),
               1) AS period_start
    FROM export_files
    WHERE regexp_matches(regexp_extract(file_name, '([^/]*)$', 1), '_(\d{4})_(0[1-9]|1[0-2])\.csv$')
)
SELECT min(period_start) AS window_start,
       last_day(max(period_start)) AS window_end,
       last_day(max(period_start)) AS as_of,
       CAST(date_diff('month', min(period_start), max(period_start)) + 1 AS INTEGER) AS month_count
FROM periods
