-- Listed communities keyed 1..n in community_id order.
SELECT CAST(row_number() OVER (ORDER BY community_id) AS BIGINT) AS community_key,
       community_id, state, region
FROM communities
