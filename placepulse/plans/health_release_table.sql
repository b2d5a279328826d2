-- Health indicator rows of release files, with the release year and an 11-character tract id.
SELECT CAST(regexp_extract(source_file, '([0-9]{4})_release', 1) AS INTEGER) AS release_year,
       CASE WHEN length(TractFIPS) < 11 THEN lpad(TractFIPS, 11, '0') ELSE TractFIPS END AS GEOID20_tract,
       StateAbbr, TotalPopulation AS pop, MHLTH_CrudePrev AS mhlth, MAMMOUSE_CrudePrev AS mammouse
FROM health_indicators
WHERE regexp_matches(source_file, '[0-9]{4}_release')
