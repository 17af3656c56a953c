SELECT s.snapshot_id, s.language, count(*) AS rows
FROM city_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM snapshot_runs r WHERE r.snapshot_id = s.snapshot_id AND r.language = s.language)
GROUP BY s.snapshot_id, s.language
