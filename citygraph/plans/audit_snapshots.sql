-- needs: statement_periods
-- Every stored value with the periods in which statements gave it.
WITH ws AS (
    SELECT string_agg(chr(c), '') AS w FROM (SELECT unnest([9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195,
        8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]) AS c)
),
taken AS (SELECT snapshot_id, language, max(fetched_at) AS taken_at FROM snapshot_runs GROUP BY ALL),
picked AS (
    SELECT s.*, t.taken_at FROM city_snapshots s JOIN taken t ON t.snapshot_id = s.snapshot_id AND t.language = s.language
    QUALIFY row_number() OVER (
        PARTITION BY s.snapshot_id, s.language, s.city_id
        ORDER BY s.city_name DESC NULLS LAST, s.latitude DESC NULLS LAST, s.longitude DESC NULLS LAST, s.country DESC NULLS LAST,
            s.country_code DESC NULLS LAST, s.admin_region DESC NULLS LAST, s.population DESC NULLS LAST) = 1
),
stored AS (
    SELECT snapshot_id, language, city_id, taken_at, unnest([
        {'field': 'city_name', 'value': nullif(city_name, '')}, {'field': 'country', 'value': nullif(country, '')},
        {'field': 'country_code', 'value': nullif(country_code, '')}, {'field': 'admin_region', 'value': nullif(admin_region, '')},
        {'field': 'latitude', 'value': CAST(nullif(latitude, 0) AS VARCHAR)},
        {'field': 'longitude', 'value': CAST(nullif(longitude, 0) AS VARCHAR)},
        {'field': 'population', 'value': CAST(nullif(population, 0) AS VARCHAR)}], recursive := true)
    FROM picked
),
p AS (
    SELECT regexp_extract(subject, '[^/]*$') AS id, predicate, object, regexp_extract(object, '[^/]*$') AS target, lang, trim(object, ws.w) AS text,
        valid_from, coalesce(valid_to, TIMESTAMPTZ '9999-01-01') AS valid_to FROM statement_periods, ws
),
points AS (
    SELECT *, TRY_CAST(regexp_extract(object, '(?i)^point\(\s*([^\s()]+)\s+([^\s()]+)\s*\)$', 2) AS DOUBLE) AS lat,
        TRY_CAST(regexp_extract(object, '(?i)^point\(\s*([^\s()]+)\s+([^\s()]+)\s*\)$', 1) AS DOUBLE) AS lon
    FROM p WHERE predicate = 'P625'
),
given AS (
    SELECT id, 'city_name' AS field, text AS value, lang, valid_from, valid_to FROM p WHERE predicate = 'label' AND lang IS NOT NULL
    UNION ALL
    SELECT id, 'latitude', CAST(lat AS VARCHAR), NULL, valid_from, valid_to FROM points WHERE isfinite(lat) AND isfinite(lon)
    UNION ALL
    SELECT id, 'longitude', CAST(lon AS VARCHAR), NULL, valid_from, valid_to FROM points WHERE isfinite(lat) AND isfinite(lon)
    UNION ALL
    SELECT id, 'population', CAST(TRY_CAST(trunc(TRY_CAST(text AS DOUBLE)) AS BIGINT) AS VARCHAR), NULL, valid_from, valid_to
    FROM p WHERE predicate = 'P1082' AND isfinite(TRY_CAST(text AS DOUBLE))
    UNION ALL
    SELECT k.id, CASE WHEN v.predicate = 'P297' THEN 'country_code' WHEN k.predicate = 'P17' THEN 'country' ELSE 'admin_region' END, v.text,
        CASE WHEN v.predicate = 'label' THEN v.lang END, greatest(k.valid_from, v.valid_from), least(k.valid_to, v.valid_to)
    FROM p k JOIN p v ON v.id = k.target
        AND (v.predicate = 'label' AND v.lang IS NOT NULL AND k.predicate IN ('P17', 'P131') OR v.predicate = 'P297' AND k.predicate = 'P17')
    WHERE greatest(k.valid_from, v.valid_from) < least(k.valid_to, v.valid_to)
)
SELECT s.snapshot_id, s.language, s.city_id, s.field,
    CASE WHEN coalesce(bool_or(g.valid_from <= s.taken_at AND s.taken_at < g.valid_to), false) THEN 'current'
        WHEN coalesce(bool_or(g.valid_from <= s.taken_at), false) THEN 'outdated' ELSE 'unfounded' END AS status
FROM stored s LEFT JOIN given g ON g.id = s.city_id AND g.field = s.field AND g.value = s.value AND (g.lang IS NULL OR g.lang IN (s.language, 'en'))
WHERE s.value IS NOT NULL
GROUP BY s.snapshot_id, s.language, s.city_id, s.field
