-- needs: extract_cities
SELECT language, language || '_cities.json' AS file, count(*) AS record_count,
    '2026-04-08T14:30:00Z' AS fetched_at, false AS published
FROM extract_cities GROUP BY language
