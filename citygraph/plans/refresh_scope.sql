-- needs: extract_cities, read_latest_snapshot
WITH f AS (SELECT language, count(*) AS n FROM extract_cities GROUP BY language),
committed AS (SELECT DISTINCT language FROM snapshot_runs),
s AS (
    SELECT c.language, coalesce(r.n, 0) AS n
    FROM committed c
    LEFT JOIN (SELECT language, count(*) AS n FROM read_latest_snapshot GROUP BY language) r ON r.language = c.language
)
SELECT coalesce(f.language, s.language) AS language,
    CASE WHEN f.n > 0 AND s.language IS NOT NULL THEN 'merge' WHEN f.n > 0 THEN 'fresh' ELSE 'skip' END AS action,
    coalesce(f.n, 0) AS fresh_rows, coalesce(s.n, 0) AS stored_rows
FROM f FULL JOIN s ON f.language = s.language
