-- needs: whitespace, city_entities, population_values
SELECT c.city_id, p.population
FROM (SELECT DISTINCT city_id FROM city_entities) c
LEFT JOIN (SELECT city_id, max(population) AS population FROM population_values GROUP BY city_id) p
    ON p.city_id = c.city_id
