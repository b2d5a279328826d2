-- Merged post rows with typed columns; rows without a usable position or time are left out.
WITH original_files AS (SELECT DISTINCT source_file FROM post_scores),
chosen AS (
    SELECT source_file, message_id, score, 'original' AS origin FROM post_scores
    UNION ALL
    SELECT source_file, message_id, score, 'recomputed' AS origin FROM rescores
    WHERE source_file NOT IN (SELECT source_file FROM original_files)
),
merged AS (
    SELECT p.*, c.score, c.origin
    FROM geo_posts p JOIN chosen c ON c.source_file = p.source_file AND c.message_id = p.message_id
),
typed AS (
    SELECT message_id, user_id,
           CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S')
                WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                     THEN try_strptime(date, '%Y-%m-%dT%H:%M:%SZ') END AS ts,
           text,
           CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trim(latitude) AS DOUBLE) END AS latitude,
           CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(trim(longitude) AS DOUBLE) END AS longitude,
           coalesce("GPS" IN ('True', 'true'), false) AS gps,
           coalesce(CASE WHEN regexp_full_match(trim(spatialerror), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                         THEN CAST(trim(spatialerror) AS DOUBLE) END, 10000.0) AS spatialerror,
           CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
           source_file, origin
    FROM merged
)
SELECT message_id, user_id, ts AS date, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       text, latitude, longitude, gps, spatialerror, score, source_file, origin
FROM typed
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND ts IS NOT NULL
