-- needs: snapshot_pair
SELECT language, city_id,
    NOT (o_city_name IS NOT DISTINCT FROM n_city_name AND o_latitude IS NOT DISTINCT FROM n_latitude
         AND o_longitude IS NOT DISTINCT FROM n_longitude AND o_country IS NOT DISTINCT FROM n_country
         AND o_country_code IS NOT DISTINCT FROM n_country_code
         AND o_admin_region IS NOT DISTINCT FROM n_admin_region
         AND o_population IS NOT DISTINCT FROM n_population) AS changed
FROM snapshot_pair WHERE in_old AND in_new
