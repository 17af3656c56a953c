SELECT subject, object,
    CASE WHEN isfinite(lat) AND isfinite(lon) THEN lat END AS latitude,
    CASE WHEN isfinite(lat) AND isfinite(lon) THEN lon END AS longitude,
    coalesce(isfinite(lat) AND isfinite(lon), false) AS valid
FROM (
    SELECT subject, object,
        TRY_CAST(regexp_extract(object, '(?i)^point\(\s*([^\s()]+)\s+([^\s()]+)\s*\)$', 2) AS DOUBLE) AS lat,
        TRY_CAST(regexp_extract(object, '(?i)^point\(\s*([^\s()]+)\s+([^\s()]+)\s*\)$', 1) AS DOUBLE) AS lon
    FROM kg_statements WHERE predicate = 'P625'
)
