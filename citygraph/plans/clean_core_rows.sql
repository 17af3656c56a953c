-- needs: whitespace
SELECT ord, language, regexp_extract(trim(city, whitespace.w), '[^/]*$') AS city_id,
    trim(label, whitespace.w) AS city_name, TRY_CAST(lat AS DOUBLE) AS latitude,
    TRY_CAST(lon AS DOUBLE) AS longitude
FROM core_rows, whitespace
WHERE trim(city, whitespace.w) <> '' AND isfinite(TRY_CAST(lat AS DOUBLE)) AND isfinite(TRY_CAST(lon AS DOUBLE))
