-- Reviews: latest delivery per review_id, typed dates and whole-number rating, texts as given.
WITH current AS (
    SELECT source_file, max(ingested_at) AS ingested_at FROM reviews GROUP BY source_file
),
landed AS (
    SELECT CASE WHEN r.review_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_id END AS review_id,
           CASE WHEN r.community_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.community_id END AS community_id,
           CASE WHEN r.review_date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_date END AS review_date,
           CASE WHEN r.rating IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.rating END AS rating,
           CASE WHEN r.review_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.review_text END AS review_text,
           CASE WHEN r.response_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.response_text END AS response_text,
           CASE WHEN r.responded_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A') THEN NULL ELSE r.responded_at END AS responded_at,
           r.source_file, r.ingested_at
    FROM reviews r
    JOIN current c ON c.source_file = r.source_file AND c.ingested_at = r.ingested_at
),
latest AS (
    SELECT * FROM landed
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY ingested_at DESC, source_file DESC, community_id DESC NULLS LAST, review_date DESC NULLS LAST, rating DESC NULLS LAST, review_text DESC NULLS LAST, response_text DESC NULLS LAST, responded_at DESC NULLS LAST) = 1
)
SELECT review_id, community_id,
       CASE WHEN regexp_full_match(regexp_replace(review_date, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(regexp_replace(review_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(review_date, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(review_date, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS review_date,
       CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d+)?')
                 AND CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) = floor(CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)))
            THEN CAST(CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DECIMAL(18,4)) AS BIGINT) END AS rating,
       review_text, response_text,
       CASE WHEN regexp_full_match(regexp_replace(responded_at, '^\s+|\s+$', '', 'g'), '\d{4}-\d{1,2}-\d{1,2}') THEN CAST(try_strptime(regexp_replace(responded_at, '^\s+|\s+$', '', 'g'), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(regexp_replace(responded_at, '^\s+|\s+$', '', 'g'), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(regexp_replace(responded_at, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) END AS responded_at,
       source_file, ingested_at
FROM latest
WHERE community_id IN (SELECT community_id FROM communities)
