-- Leases: latest delivery per lease_id, typed dates and rate, listed communities only.
WITH current AS (
    SELECT source_file, max(ingested_at) AS ingested_at FROM leases GROUP BY source_file
),
landed AS (
    SELECT CASE WHEN r.lease_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.lease_id END AS lease_id,
           CASE WHEN r.resident_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.resident_id END AS resident_id,
           CASE WHEN r.unit_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.unit_id END AS unit_id,
           CASE WHEN r.community_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.community_id END AS community_id,
           CASE WHEN r.move_in_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.move_in_date END AS move_in_date,
           CASE WHEN r.move_out_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.move_out_date END AS move_out_date,
           CASE WHEN r.move_out_reason IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.move_out_reason END AS move_out_reason,
           CASE WHEN r.monthly_rate IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.monthly_rate END AS monthly_rate,
           r.source_file, r.ingested_at
    FROM leases r
    JOIN current c ON c.source_file = r.source_file AND c.ingested_at = r.ingested_at
),
latest AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY lease_id
        ORDER BY ingested_at DESC, source_file DESC, resident_id DESC NULLS LAST, unit_id DESC NULLS LAST, community_id DESC NULLS LAST, move_in_date DESC NULLS LAST, move_out_date DESC NULLS LAST, move_out_reason DESC NULLS LAST, monthly_rate DESC NULLS LAST) = 1
)
SELECT lease_id, resident_id, unit_id, community_id,
       CASE WHEN regexp_full_match(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS move_in_date,
       CASE WHEN regexp_full_match(regexp_replace(move_out_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(regexp_replace(move_out_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(move_out_date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(move_out_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS move_out_date,
       move_out_reason,
       CASE WHEN regexp_full_match(regexp_replace(monthly_rate, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?') THEN CAST(regexp_replace(monthly_rate, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) END AS monthly_rate,
       source_file, ingested_at
FROM latest
WHERE community_id IN (SELECT community_id FROM communities)
