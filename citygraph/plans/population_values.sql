-- needs: whitespace
-- Usable population values per subject id: finite, truncated toward zero, within bigint.
SELECT city_id, v AS population FROM (
    SELECT regexp_extract(subject, '[^/]*$') AS city_id,
        TRY_CAST(trim(object, whitespace.w) AS DOUBLE) AS d,
        TRY_CAST(trunc(TRY_CAST(trim(object, whitespace.w) AS DOUBLE)) AS BIGINT) AS v
    FROM kg_statements, whitespace WHERE predicate = 'P1082'
) WHERE isfinite(d) AND v IS NOT NULL
