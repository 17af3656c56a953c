-- needs: extract_cities
SELECT language, city_id, missing FROM (
    SELECT language, city_id, list_filter([
        CASE WHEN country IS NULL OR country = '' THEN 'country' END,
        CASE WHEN population IS NULL OR population = 0 THEN 'population' END,
        CASE WHEN admin_region IS NULL OR admin_region = '' THEN 'admin_region' END], lambda x: x IS NOT NULL) AS missing
    FROM extract_cities
) WHERE len(missing) > 0
