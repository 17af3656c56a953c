-- needs: point_coordinates, city_ids
WITH pts AS (SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id FROM point_coordinates WHERE valid),
lab AS (SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id FROM kg_statements
        WHERE predicate = 'label' AND lang = 'en')
SELECT city_id, no_point, no_label FROM (
    SELECT c.city_id, c.city_id NOT IN (SELECT city_id FROM pts) AS no_point,
        c.city_id NOT IN (SELECT city_id FROM lab) AS no_label
    FROM city_ids c
) WHERE no_point OR no_label
