WITH committed AS (SELECT DISTINCT snapshot_id, language FROM snapshot_runs),
picked AS (
    SELECT s.*, row_number() OVER (
        PARTITION BY s.snapshot_id, s.language, s.city_id
        ORDER BY s.city_name DESC NULLS LAST, s.latitude DESC NULLS LAST, s.longitude DESC NULLS LAST,
            s.country DESC NULLS LAST, s.country_code DESC NULLS LAST, s.admin_region DESC NULLS LAST,
            s.population DESC NULLS LAST) AS rn
    FROM city_snapshots s
    JOIN committed c ON c.snapshot_id = s.snapshot_id AND c.language = s.language
),
counted AS (
    SELECT snapshot_id, language, count(*) AS cities,
        count(*) FILTER (WHERE country IS NOT NULL AND country <> '') AS with_country,
        count(*) FILTER (WHERE population IS NOT NULL AND population <> 0) AS with_population,
        count(*) FILTER (WHERE admin_region IS NOT NULL AND admin_region <> '') AS with_region
    FROM picked WHERE rn = 1 GROUP BY snapshot_id, language
)
SELECT snapshot_id, language, cities, with_country, with_population, with_region,
    (100 * with_country) // cities AS pct_country, (100 * with_population) // cities AS pct_population,
    (100 * with_region) // cities AS pct_region
FROM counted
