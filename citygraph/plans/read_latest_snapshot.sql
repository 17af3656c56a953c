WITH committed AS (SELECT DISTINCT snapshot_id, language FROM snapshot_runs),
ranked AS (
    SELECT snapshot_id, language, row_number() OVER (PARTITION BY language ORDER BY snapshot_id DESC) AS age
    FROM committed
),
picked AS (
    SELECT s.*, row_number() OVER (
        PARTITION BY s.snapshot_id, s.language, s.city_id
        ORDER BY s.city_name DESC NULLS LAST, s.latitude DESC NULLS LAST, s.longitude DESC NULLS LAST,
            s.country DESC NULLS LAST, s.country_code DESC NULLS LAST, s.admin_region DESC NULLS LAST,
            s.population DESC NULLS LAST) AS rn
    FROM city_snapshots s
    JOIN ranked r ON r.snapshot_id = s.snapshot_id AND r.language = s.language AND r.age = 1
)
SELECT snapshot_id, city_id, city_name, language, latitude, longitude, country, country_code,
    admin_region, population
FROM picked WHERE rn = 1
