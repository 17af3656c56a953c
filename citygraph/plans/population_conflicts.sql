-- needs: whitespace, population_values, city_ids
SELECT city_id, count(*) AS "values", min(population) AS least, max(population) AS greatest
FROM (SELECT DISTINCT city_id, population FROM population_values)
WHERE city_id IN (SELECT city_id FROM city_ids)
GROUP BY city_id HAVING count(*) > 1
