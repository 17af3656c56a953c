-- needs: extract_cities, native_names
SELECT e.language, count(*) AS cities, count(n.lang) AS native_names
FROM extract_cities e
LEFT JOIN native_names n ON n.city_id = e.city_id AND n.lang = e.language
GROUP BY e.language
