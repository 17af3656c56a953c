-- needs: extract_cities
SELECT language, city_id, country FROM extract_cities
