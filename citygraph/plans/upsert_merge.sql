-- needs: snapshot_pair
SELECT coalesce(n_snapshot_id, o_snapshot_id) AS snapshot_id, city_id,
    CASE WHEN in_old AND in_new THEN coalesce(nullif(n_city_name, ''), o_city_name)
         WHEN in_new THEN n_city_name ELSE o_city_name END AS city_name,
    language,
    CASE WHEN in_old AND in_new THEN (CASE WHEN n_latitude = 0 THEN o_latitude ELSE n_latitude END)
         WHEN in_new THEN n_latitude ELSE o_latitude END AS latitude,
    CASE WHEN in_old AND in_new THEN (CASE WHEN n_longitude = 0 THEN o_longitude ELSE n_longitude END)
         WHEN in_new THEN n_longitude ELSE o_longitude END AS longitude,
    CASE WHEN in_old AND in_new THEN coalesce(nullif(n_country, ''), o_country)
         WHEN in_new THEN n_country ELSE o_country END AS country,
    CASE WHEN in_old AND in_new THEN coalesce(nullif(n_country_code, ''), o_country_code)
         WHEN in_new THEN n_country_code ELSE o_country_code END AS country_code,
    CASE WHEN in_old AND in_new THEN coalesce(nullif(n_admin_region, ''), o_admin_region)
         WHEN in_new THEN n_admin_region ELSE o_admin_region END AS admin_region,
    CASE WHEN in_old AND in_new THEN (CASE WHEN n_population IS NULL OR n_population = 0 THEN o_population ELSE n_population END)
         WHEN in_new THEN n_population ELSE o_population END AS population
FROM snapshot_pair
