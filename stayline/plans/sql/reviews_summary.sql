-- Review count, mean rating and response rate per community over all cleaned reviews.
WITH current AS (
    SELECT source_file, max(ingested_at) AS ingested_at FROM reviews GROUP BY source_file
),
landed AS (
    SELECT CASE WHEN r.review_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_id END AS review_id,
           CASE WHEN r.community_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.community_id END AS community_id,
           CASE WHEN r.rating IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.rating END AS rating,
           CASE WHEN r.review_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_date END AS review_date,
           CASE WHEN r.review_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_text END AS review_text,
           CASE WHEN r.responded_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.responded_at END AS responded_at,
           CASE WHEN r.response_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.response_text END AS response_text,
           r.source_file, r.ingested_at
    FROM reviews r
    JOIN current c ON c.source_file = r.source_file AND c.ingested_at = r.ingested_at
),
latest AS (
    SELECT community_id, rating, response_text IS NOT NULL AS answered
    FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, source_file DESC, community_id DESC NULLS LAST,
                 review_date DESC NULLS LAST, rating DESC NULLS LAST,
                 review_text DESC NULLS LAST, response_text DESC NULLS LAST,
                 responded_at DESC NULLS LAST) = 1
),
typed AS (
    SELECT community_id, answered,
           CASE WHEN regexp_matches(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '^[+-]?\d+(\.\d+)?$')
                     AND CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4))
                         = floor(CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)))
                THEN CAST(CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) AS BIGINT) END AS rating
    FROM latest
    WHERE community_id IN (SELECT community_id FROM communities)
),
grouped AS (
    SELECT community_id, count(*) AS n, sum(rating) AS s, count(rating) AS k,
           count(*) FILTER (WHERE answered) AS a
    FROM typed
    GROUP BY community_id
)
SELECT community_id,
       CAST(n AS BIGINT) AS review_count,
       CAST(CASE WHEN k > 0 THEN sign(s) * ((200 * abs(s) + k) // (2 * k)) / 100.0 END AS DOUBLE) AS avg_rating,
       CAST(((2000 * a + n) // (2 * n)) / 10.0 AS DOUBLE) AS response_rate_pct
FROM grouped
ORDER BY community_id
