WITH committed AS (SELECT DISTINCT snapshot_id, language FROM snapshot_runs),
pairs AS (
    SELECT DISTINCT s.snapshot_id, s.language, s.city_id
    FROM city_snapshots s JOIN committed c ON c.snapshot_id = s.snapshot_id AND c.language = s.language
),
latest AS (SELECT language, max(snapshot_id) AS latest_id FROM committed GROUP BY language)
SELECT p.language, p.city_id, count(*) AS snapshots, min(p.snapshot_id) AS first_snapshot,
    max(p.snapshot_id) AS last_snapshot, max(p.snapshot_id) = any_value(l.latest_id) AS in_latest
FROM pairs p JOIN latest l ON l.language = p.language
GROUP BY p.language, p.city_id
