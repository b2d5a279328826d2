-- One integer population per 15-character block id; non-integer counts (the label row) are dropped.
SELECT regexp_replace(GEO_ID, '^.*US', '') AS GEOID20, sum(CAST(trim(P1_001N) AS BIGINT)) AS population
FROM block_population
WHERE regexp_full_match(trim(P1_001N), '[+-]?[0-9]+') AND length(regexp_replace(GEO_ID, '^.*US', '')) = 15
GROUP BY 1
