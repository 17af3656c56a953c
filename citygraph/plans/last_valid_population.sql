-- needs: whitespace, dedup_last_core
SELECT language, city_id, population FROM (
    SELECT language, city_id, v AS population,
        row_number() OVER (PARTITION BY language, city_id ORDER BY ord DESC) AS rn
    FROM (
        SELECT r.ord, r.language, regexp_extract(trim(r.city, whitespace.w), '[^/]*$') AS city_id,
            TRY_CAST(trim(r.pop, whitespace.w) AS DOUBLE) AS d,
            TRY_CAST(trunc(TRY_CAST(trim(r.pop, whitespace.w) AS DOUBLE)) AS BIGINT) AS v
        FROM population_rows r, whitespace
    )
    WHERE isfinite(d) AND v IS NOT NULL
        AND (language, city_id) IN (SELECT (language, city_id) FROM dedup_last_core)
) WHERE rn = 1
