-- needs: read_latest_snapshot, read_previous_snapshot
-- Keys of the previous (o) and latest (n) snapshots of languages that have both.
SELECT coalesce(n.language, o.language) AS language, coalesce(n.city_id, o.city_id) AS city_id,
    o.city_id IS NOT NULL AS in_old, n.city_id IS NOT NULL AS in_new,
    o.snapshot_id AS o_snapshot_id, o.city_name AS o_city_name, o.latitude AS o_latitude,
    o.longitude AS o_longitude, o.country AS o_country, o.country_code AS o_country_code,
    o.admin_region AS o_admin_region, o.population AS o_population,
    n.snapshot_id AS n_snapshot_id, n.city_name AS n_city_name, n.latitude AS n_latitude,
    n.longitude AS n_longitude, n.country AS n_country, n.country_code AS n_country_code,
    n.admin_region AS n_admin_region, n.population AS n_population
FROM read_previous_snapshot o
FULL JOIN (SELECT * FROM read_latest_snapshot
           WHERE language IN (SELECT language FROM read_previous_snapshot)) n
    ON n.language = o.language AND n.city_id = o.city_id
