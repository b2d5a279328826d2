-- Per year and over all years (year NULL): post files with and without an original score file.
WITH manifest AS (
    SELECT regexp_extract(path, '^posts/([0-9]{4})/', 1) AS y,
           regexp_extract(path, '^posts/[0-9]{4}/([^/]+)\.csv\.gz$', 1) AS stem
    FROM archive_files WHERE regexp_full_match(path, 'posts/[0-9]{4}/[^/]+\.csv\.gz')
),
flagged AS (
    SELECT CAST(m.y AS INTEGER) AS year,
           EXISTS (SELECT 1 FROM archive_files a WHERE a.path = 'sentiment/' || m.y || '/score_' || m.stem || '.csv.gz') AS present,
           EXISTS (SELECT 1 FROM archive_files a WHERE starts_with(a.path, 'sentiment/' || m.y || '/')) AS has_dir
    FROM manifest m
)
SELECT year, count(*) AS total_post_files,
       count(*) FILTER (WHERE present) AS score_files_exist,
       count(*) FILTER (WHERE NOT present) AS score_files_missing,
       round(100.0 * count(*) FILTER (WHERE present) / count(*), 2) AS coverage_percentage,
       count(*) FILTER (WHERE NOT present AND NOT has_dir) AS missing_directory
FROM flagged
GROUP BY GROUPING SETS ((year), ())
