-- Per year: valid and invalid recomputed files, rows, unusable scores, row-weighted mean, success rate.
WITH files AS (
    SELECT regexp_extract(path, '^sentiment_recomputed/[0-9]{4}/score_([^/]+)\.csv\.gz$', 1) AS source_file
    FROM archive_files WHERE regexp_full_match(path, 'sentiment_recomputed/[0-9]{4}/score_[^/]+\.csv\.gz')
    UNION
    SELECT DISTINCT source_file FROM rescores
),
stats AS (
    SELECT source_file, count(*) AS row_count,
           count(*) FILTER (WHERE score IS NULL OR isnan(score)) AS null_scores,
           avg(score) FILTER (WHERE NOT isnan(score)) AS mean_score
    FROM rescores GROUP BY source_file
),
report AS (
    SELECT TRY_CAST(substr(f.source_file, 1, 4) AS INTEGER) AS year, coalesce(s.row_count, 0) > 0 AS valid,
           coalesce(s.row_count, 0) AS row_count, coalesce(s.null_scores, 0) AS null_scores, s.mean_score
    FROM files f LEFT JOIN stats s ON s.source_file = f.source_file
)
SELECT year,
       count(*) FILTER (WHERE valid) AS valid_files,
       count(*) FILTER (WHERE NOT valid) AS invalid_files,
       coalesce(sum(row_count) FILTER (WHERE valid), 0) AS total_rows,
       coalesce(sum(null_scores) FILTER (WHERE valid), 0) AS total_null_scores,
       sum(mean_score * (row_count - null_scores)) FILTER (WHERE valid AND mean_score IS NOT NULL)
           / nullif(sum(row_count - null_scores) FILTER (WHERE valid AND mean_score IS NOT NULL), 0) AS weighted_mean,
       round(100.0 * count(*) FILTER (WHERE valid) / count(*), 2) AS success_rate
FROM report GROUP BY year
