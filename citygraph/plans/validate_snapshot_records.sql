SELECT snapshot_id, language, city_id, list_filter([
        CASE WHEN city_name IS NULL THEN 'city_name' END,
        CASE WHEN latitude IS NULL THEN 'latitude' END,
        CASE WHEN longitude IS NULL THEN 'longitude' END], lambda x: x IS NOT NULL) AS missing
FROM city_snapshots
WHERE city_name IS NULL OR latitude IS NULL OR longitude IS NULL
