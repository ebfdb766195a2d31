-- Landed rows of each community-bearing source passing and failing the community rule.
WITH tagged AS (
    SELECT 'resident_snapshots' AS table_name, community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) AS latest FROM resident_snapshots
    UNION ALL
    SELECT 'incident_reports', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM incident_reports
    UNION ALL
    SELECT 'unit_snapshots', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM unit_snapshots
    UNION ALL
    SELECT 'leases', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM leases
    UNION ALL
    SELECT 'shifts', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM shifts
    UNION ALL
    SELECT 'reviews', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM reviews
    UNION ALL
    SELECT 'leads', community_id, source_file, ingested_at,
           max(ingested_at) OVER (PARTITION BY source_file) FROM leads
)
SELECT table_name,
       CAST(count(*) FILTER (WHERE community_id IN (SELECT community_id FROM communities)) AS BIGINT) AS clean_rows,
       CAST(count(*) FILTER (WHERE community_id IS NULL
                             OR community_id NOT IN (SELECT community_id FROM communities)) AS BIGINT) AS rejected_rows
FROM tagged
WHERE ingested_at = latest
GROUP BY table_name
