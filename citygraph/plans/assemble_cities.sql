-- needs: dedup_last_core, last_valid_country, last_valid_population, last_valid_admin
SELECT d.city_id, d.city_name, d.language, d.latitude, d.longitude, c.country,
    CAST(NULL AS VARCHAR) AS country_code, a.admin_region, p.population
FROM dedup_last_core d
LEFT JOIN last_valid_country c ON c.language = d.language AND c.city_id = d.city_id
LEFT JOIN last_valid_population p ON p.language = d.language AND p.city_id = d.city_id
LEFT JOIN last_valid_admin a ON a.language = d.language AND a.city_id = d.city_id
