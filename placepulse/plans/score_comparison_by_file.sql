-- Per file with both score sets: agreement of recomputed with original scores and a verdict.
WITH both_files AS (
    SELECT source_file FROM post_scores INTERSECT SELECT source_file FROM rescores
),
n_orig AS (SELECT source_file, count(*) AS n FROM post_scores GROUP BY source_file),
n_re AS (SELECT source_file, count(*) AS n FROM rescores GROUP BY source_file),
pairs AS (
    SELECT o.source_file, o.score AS a, r.score AS b, abs(o.score - r.score) AS d
    FROM post_scores o JOIN rescores r ON r.source_file = o.source_file AND r.message_id = o.message_id
    WHERE o.score IS NOT NULL AND NOT isnan(o.score) AND r.score IS NOT NULL AND NOT isnan(r.score)
),
stats AS (
    SELECT source_file, count(*) AS n_pairs, avg(d) AS mean_abs_diff, max(d) AS max_abs_diff,
           median(d) AS median_abs_diff, count(*) FILTER (WHERE d = 0) AS exact_matches,
           count(*) FILTER (WHERE d <= 0.001) AS within_tolerance,
           CASE WHEN isnan(corr(a, b)) THEN NULL ELSE corr(a, b) END AS correlation
    FROM pairs GROUP BY source_file
)
SELECT f.source_file, o.n AS n_original, r.n AS n_recomputed, coalesce(s.n_pairs, 0) AS n_pairs,
       s.mean_abs_diff, s.max_abs_diff, s.median_abs_diff, s.exact_matches, s.within_tolerance, s.correlation,
       CASE WHEN s.correlation > 0.99 AND s.mean_abs_diff < 0.001 THEN 'pass'
            WHEN s.correlation > 0.95 THEN 'warn' ELSE 'fail' END AS verdict
FROM both_files f
JOIN n_orig o ON o.source_file = f.source_file
JOIN n_re r ON r.source_file = f.source_file
LEFT JOIN stats s ON s.source_file = f.source_file
