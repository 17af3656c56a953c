-- needs: extract_cities, read_latest_snapshot
SELECT l.language, l.city_id, l.city_name, l.snapshot_id
FROM read_latest_snapshot l
WHERE l.language IN (SELECT language FROM extract_cities)
    AND NOT EXISTS (SELECT 1 FROM extract_cities e WHERE e.language = l.language AND e.city_id = l.city_id)
