-- needs: whitespace, dedup_last_core
SELECT language, city_id, admin_region FROM (
    SELECT r.language, regexp_extract(trim(r.city, whitespace.w), '[^/]*$') AS city_id,
        trim(r.adminLabel, whitespace.w) AS admin_region,
        row_number() OVER (PARTITION BY r.language, regexp_extract(trim(r.city, whitespace.w), '[^/]*$')
                           ORDER BY r.ord DESC) AS rn
    FROM admin_rows r, whitespace
    WHERE trim(r.adminLabel, whitespace.w) <> ''
        AND (r.language, regexp_extract(trim(r.city, whitespace.w), '[^/]*$'))
            IN (SELECT (language, city_id) FROM dedup_last_core)
) WHERE rn = 1
