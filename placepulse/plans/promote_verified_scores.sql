-- Promotion plan of valid recomputed score files (default flags: no overwrite): copy unless the target is listed.
WITH stats AS (
    SELECT source_file, count(*) AS row_count FROM rescores GROUP BY source_file
),
plan AS (
    SELECT source_file, TRY_CAST(substr(source_file, 1, 4) AS INTEGER) AS year, row_count
    FROM stats WHERE row_count > 0
)
SELECT p.source_file, p.year,
       'sentiment_recomputed/' || CAST(p.year AS VARCHAR) || '/score_' || p.source_file || '.csv.gz' AS source_path,
       'sentiment/' || CAST(p.year AS VARCHAR) || '/score_' || p.source_file || '.csv.gz' AS target_path,
       EXISTS (SELECT 1 FROM archive_files a
               WHERE a.path = 'sentiment/' || CAST(p.year AS VARCHAR) || '/score_' || p.source_file || '.csv.gz') AS target_exists,
       CASE WHEN EXISTS (SELECT 1 FROM archive_files a
                         WHERE a.path = 'sentiment/' || CAST(p.year AS VARCHAR) || '/score_' || p.source_file || '.csv.gz')
            THEN 'skip' ELSE 'copy' END AS action,
       p.row_count
FROM plan p
