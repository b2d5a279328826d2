-- All recomputed scores against their originals pooled over files, with the same verdict rule.
WITH both_files AS (
    SELECT source_file FROM post_scores INTERSECT SELECT source_file FROM rescores
),
pairs AS (
    SELECT o.source_file, o.score AS a, r.score AS b, abs(o.score - r.score) AS d
    FROM post_scores o JOIN rescores r ON r.source_file = o.source_file AND r.message_id = o.message_id
    WHERE o.score IS NOT NULL AND NOT isnan(o.score) AND r.score IS NOT NULL AND NOT isnan(r.score)
),
file_stats AS (
    SELECT f.source_file, avg(p.d) AS mean_abs_diff,
           CASE WHEN isnan(corr(p.a, p.b)) THEN NULL ELSE corr(p.a, p.b) END AS correlation
    FROM both_files f LEFT JOIN pairs p ON p.source_file = f.source_file
    GROUP BY f.source_file
),
per_file AS (
    SELECT source_file,
           CASE WHEN correlation > 0.99 AND mean_abs_diff < 0.001 THEN 'pass'
                WHEN correlation > 0.95 THEN 'warn' ELSE 'fail' END AS verdict
    FROM file_stats
),
pooled AS (
    SELECT count(DISTINCT source_file) AS files_compared, count(*) AS n_pairs,
           avg(a) AS mean_original, stddev_samp(a) AS std_original,
           avg(b) AS mean_recomputed, stddev_samp(b) AS std_recomputed,
           avg(d) AS mean_abs_diff, max(d) AS max_abs_diff, median(d) AS median_abs_diff,
           count(*) FILTER (WHERE d = 0) AS exact_matches, count(*) FILTER (WHERE d <= 0.001) AS within_tolerance,
           CASE WHEN isnan(corr(a, b)) THEN NULL ELSE corr(a, b) END AS correlation
    FROM pairs
)
SELECT files_compared, n_pairs, mean_original, std_original, mean_recomputed, std_recomputed,
       mean_abs_diff, max_abs_diff, median_abs_diff, exact_matches, within_tolerance, correlation,
       CASE WHEN correlation > 0.99 AND mean_abs_diff < 0.001 THEN 'pass'
            WHEN correlation > 0.95 THEN 'warn' ELSE 'fail' END AS verdict,
       (SELECT count(*) FROM per_file WHERE verdict = 'fail') AS files_failed
FROM pooled
