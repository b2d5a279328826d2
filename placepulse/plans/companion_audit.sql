-- Post files whose original score file is not listed, and whether its whole year folder is missing.
WITH manifest AS (
    SELECT regexp_extract(path, '^posts/([0-9]{4})/', 1) AS y,
           regexp_extract(path, '^posts/[0-9]{4}/([^/]+)\.csv\.gz$', 1) AS stem, path
    FROM archive_files WHERE regexp_full_match(path, 'posts/[0-9]{4}/[^/]+\.csv\.gz')
)
SELECT CAST(m.y AS INTEGER) AS year, m.stem AS file_name, m.path AS post_path,
       'sentiment/' || m.y || '/score_' || m.stem || '.csv.gz' AS expected_score_path,
       CASE WHEN EXISTS (SELECT 1 FROM archive_files a WHERE starts_with(a.path, 'sentiment/' || m.y || '/'))
            THEN 'file missing' ELSE 'directory missing' END AS reason
FROM manifest m
WHERE NOT EXISTS (SELECT 1 FROM archive_files a WHERE a.path = 'sentiment/' || m.y || '/score_' || m.stem || '.csv.gz')
