-- needs: extract_cities, next_snapshot_id
WITH committed AS (SELECT DISTINCT snapshot_id, language FROM snapshot_runs),
ranked AS (
    SELECT snapshot_id, language, row_number() OVER (PARTITION BY language ORDER BY snapshot_id DESC) AS age
    FROM committed
),
fresh AS (SELECT language, count(DISTINCT city_id) AS record_count FROM extract_cities GROUP BY language)
SELECT l.language,
    CASE WHEN f.language IS NOT NULL THEN (SELECT id FROM next_snapshot_id) ELSE r1.snapshot_id END AS latest,
    CASE WHEN f.language IS NOT NULL THEN r1.snapshot_id ELSE r2.snapshot_id END AS previous,
    f.record_count
FROM (SELECT DISTINCT language FROM language_codes WHERE language IS NOT NULL) l
LEFT JOIN fresh f ON f.language = l.language
LEFT JOIN ranked r1 ON r1.language = l.language AND r1.age = 1
LEFT JOIN ranked r2 ON r2.language = l.language AND r2.age = 2
