-- needs: extract_cities
SELECT language, cities, with_country, with_population, with_region,
    (100 * with_country) // cities AS pct_country,
    (100 * with_population) // cities AS pct_population,
    (100 * with_region) // cities AS pct_region
FROM (
    SELECT language, count(*) AS cities,
        count(*) FILTER (WHERE country IS NOT NULL AND country <> '') AS with_country,
        count(*) FILTER (WHERE population IS NOT NULL AND population <> 0) AS with_population,
        count(*) FILTER (WHERE admin_region IS NOT NULL AND admin_region <> '') AS with_region
    FROM extract_cities GROUP BY language
)
