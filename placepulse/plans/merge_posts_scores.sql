-- Post rows paired with the score rows of their file's chosen source:
-- the original score set when it has any row for the file, else the recomputed set.
WITH original_files AS (SELECT DISTINCT source_file FROM post_scores),
chosen AS (
    SELECT source_file, message_id, score, 'original' AS origin FROM post_scores
    UNION ALL
    SELECT source_file, message_id, score, 'recomputed' AS origin FROM rescores
    WHERE source_file NOT IN (SELECT source_file FROM original_files)
)
SELECT p.message_id, p.user_id, p.date, p.text, p.latitude, p.longitude, p."GPS", p.spatialerror,
       p.source_file, c.score, c.origin
FROM geo_posts p
JOIN chosen c ON c.source_file = p.source_file AND c.message_id = p.message_id
