-- Per health file: rows, distinct tracts, ids needing zero-fill, missing values and repeated rows.
WITH distinct_rows AS (
    SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM health_indicators) GROUP BY source_file
)
SELECT h.source_file,
       TRY_CAST(nullif(regexp_extract(h.source_file, '([0-9]{4})_release', 1), '') AS INTEGER) AS release_year,
       count(*) AS rows,
       count(DISTINCT CASE WHEN length(TractFIPS) < 11 THEN lpad(TractFIPS, 11, '0') ELSE TractFIPS END) AS distinct_tracts,
       count(*) FILTER (WHERE length(TractFIPS) < 11) AS short_ids,
       count(*) FILTER (WHERE TotalPopulation IS NULL) AS null_pop,
       count(*) FILTER (WHERE MHLTH_CrudePrev IS NULL) AS null_mhlth,
       count(*) FILTER (WHERE MAMMOUSE_CrudePrev IS NULL) AS null_mammouse,
       count(*) - min(d.n) AS repeated_rows
FROM health_indicators h JOIN distinct_rows d ON d.source_file = h.source_file
GROUP BY h.source_file
