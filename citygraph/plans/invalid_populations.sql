-- needs: whitespace, city_ids
SELECT DISTINCT subject, object, reason FROM (
    SELECT subject, object,
        CASE WHEN trim(object, whitespace.w) = '' THEN 'blank'
             WHEN TRY_CAST(trim(object, whitespace.w) AS DOUBLE) IS NULL THEN 'unparsable'
             WHEN NOT isfinite(TRY_CAST(trim(object, whitespace.w) AS DOUBLE)) THEN 'not_finite'
             WHEN TRY_CAST(trunc(TRY_CAST(trim(object, whitespace.w) AS DOUBLE)) AS BIGINT) IS NULL THEN 'too_large'
        END AS reason
    FROM kg_statements, whitespace
    WHERE predicate = 'P1082' AND regexp_extract(subject, '[^/]*$') IN (SELECT city_id FROM city_ids)
) WHERE reason IS NOT NULL
