-- needs: read_previous_snapshot, next_snapshot_id
SELECT (SELECT id FROM next_snapshot_id) AS snapshot_id, city_id, city_name, language, latitude,
    longitude, country, country_code, admin_region, population
FROM read_previous_snapshot
