-- needs: clean_core_rows
SELECT ord, language, city_id, city_name, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY language, city_id ORDER BY ord DESC) AS rn FROM clean_core_rows
) WHERE rn = 1
