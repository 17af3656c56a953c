-- needs: admin_ancestry, city_ids
SELECT ancestor_id AS region_id, count(*) FILTER (WHERE depth = 1) AS direct, count(*) AS total
FROM admin_ancestry WHERE entity_id IN (SELECT city_id FROM city_ids)
GROUP BY ancestor_id
