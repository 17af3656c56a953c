-- needs: extract_cities
SELECT language, city_id, admin_region FROM extract_cities
