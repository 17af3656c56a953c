SELECT snapshot_id, language, city_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS variants
FROM (
    SELECT snapshot_id, city_id, city_name, language, latitude, longitude, country, country_code,
        admin_region, population, count(*) AS n
    FROM city_snapshots GROUP BY ALL
)
GROUP BY snapshot_id, language, city_id HAVING sum(n) > 1
