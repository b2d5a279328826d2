-- Per post file: the score source used (original, recomputed or failed) and its row counts.
WITH original_files AS (SELECT DISTINCT source_file FROM post_scores),
chosen AS (
    SELECT source_file, message_id, 'original' AS origin FROM post_scores
    UNION ALL
    SELECT source_file, message_id, 'recomputed' AS origin FROM rescores
    WHERE source_file NOT IN (SELECT source_file FROM original_files)
),
posts AS (SELECT source_file, count(*) AS post_rows FROM geo_posts GROUP BY source_file),
sources AS (SELECT source_file, count(*) AS score_rows, min(origin) AS origin FROM chosen GROUP BY source_file),
merged AS (
    SELECT p.source_file, count(*) AS merged_rows
    FROM geo_posts p JOIN chosen c ON c.source_file = p.source_file AND c.message_id = p.message_id
    GROUP BY p.source_file
)
SELECT p.source_file, TRY_CAST(substr(p.source_file, 1, 4) AS INTEGER) AS year,
       coalesce(s.origin, 'failed') AS status, p.post_rows,
       coalesce(s.score_rows, 0) AS score_rows, coalesce(m.merged_rows, 0) AS merged_rows
FROM posts p
LEFT JOIN sources s ON s.source_file = p.source_file
LEFT JOIN merged m ON m.source_file = p.source_file
