-- Units: typed snapshot day and rent, one row per (unit_id, snapshot_date), listed communities only.
WITH current AS (
    SELECT source_file, max(ingested_at) AS ingested_at FROM unit_snapshots GROUP BY source_file
),
landed AS (
    SELECT CASE WHEN r.unit_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.unit_id END AS unit_id,
           CASE WHEN r.community_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.community_id END AS community_id,
           CASE WHEN r.unit_type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.unit_type END AS unit_type,
           CASE WHEN r.monthly_rent IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.monthly_rent END AS monthly_rent,
           CASE WHEN r.snapshot_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.snapshot_date END AS snapshot_date,
           r.source_file, r.ingested_at
    FROM unit_snapshots r
    JOIN current c ON c.source_file = r.source_file AND c.ingested_at = r.ingested_at
),
typed AS (
    SELECT unit_id, community_id, unit_type,
           CASE WHEN regexp_full_match(regexp_replace(monthly_rent, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') THEN CAST(regexp_replace(monthly_rent, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS monthly_rent,
           CASE WHEN regexp_full_match(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(snapshot_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS snapshot_date,
           source_file, ingested_at
    FROM landed
),
latest AS (
    SELECT * FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY unit_id, snapshot_date
        ORDER BY ingested_at DESC, source_file DESC, community_id DESC NULLS LAST,
                 unit_type DESC NULLS LAST, monthly_rent DESC NULLS LAST) = 1
)
SELECT unit_id, community_id, unit_type, monthly_rent, snapshot_date, source_file, ingested_at
FROM latest
WHERE community_id IN (SELECT community_id FROM communities)
