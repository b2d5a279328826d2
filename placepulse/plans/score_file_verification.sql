-- Per recomputed score file (listed or holding rows): valid, rows, unusable scores, mean and spread.
WITH files AS (
    SELECT regexp_extract(path, '^sentiment_recomputed/[0-9]{4}/score_([^/]+)\.csv\.gz$', 1) AS source_file
    FROM archive_files WHERE regexp_full_match(path, 'sentiment_recomputed/[0-9]{4}/score_[^/]+\.csv\.gz')
    UNION
    SELECT DISTINCT source_file FROM rescores
),
stats AS (
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS null_scores,
           avg(score) FILTER (WHERE NOT isnan(score)) AS mean_score,
           stddev_samp(score) FILTER (WHERE NOT isnan(score)) AS std_score
    FROM rescores GROUP BY source_file
)
SELECT f.source_file, TRY_CAST(substr(f.source_file, 1, 4) AS INTEGER) AS year,
       coalesce(s.row_count, 0) > 0 AS valid, coalesce(s.row_count, 0) AS row_count,
       coalesce(s.null_scores, 0) AS null_scores, s.mean_score, s.std_score
FROM files f LEFT JOIN stats s ON s.source_file = f.source_file
