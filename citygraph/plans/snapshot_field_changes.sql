-- needs: snapshot_pair
WITH both_sides AS (SELECT * FROM snapshot_pair WHERE in_old AND in_new),
fields AS (
    SELECT language, city_id, 'city_name' AS field, o_city_name AS old_value, n_city_name AS new_value FROM both_sides
    UNION ALL SELECT language, city_id, 'latitude', CAST(o_latitude AS VARCHAR), CAST(n_latitude AS VARCHAR) FROM both_sides
        WHERE o_latitude IS DISTINCT FROM n_latitude
    UNION ALL SELECT language, city_id, 'longitude', CAST(o_longitude AS VARCHAR), CAST(n_longitude AS VARCHAR) FROM both_sides
        WHERE o_longitude IS DISTINCT FROM n_longitude
    UNION ALL SELECT language, city_id, 'country', o_country, n_country FROM both_sides
    UNION ALL SELECT language, city_id, 'country_code', o_country_code, n_country_code FROM both_sides
    UNION ALL SELECT language, city_id, 'admin_region', o_admin_region, n_admin_region FROM both_sides
    UNION ALL SELECT language, city_id, 'population', CAST(o_population AS VARCHAR), CAST(n_population AS VARCHAR) FROM both_sides
        WHERE o_population IS DISTINCT FROM n_population
)
SELECT language, city_id, field, old_value, new_value FROM fields
WHERE old_value IS DISTINCT FROM new_value OR field IN ('latitude', 'longitude', 'population')
