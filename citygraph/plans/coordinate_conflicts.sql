-- needs: point_coordinates, city_ids
SELECT city_id, count(*) AS points, max(latitude) - min(latitude) AS lat_span,
    max(longitude) - min(longitude) AS lon_span
FROM (
    SELECT DISTINCT regexp_extract(subject, '[^/]*$') AS city_id, latitude, longitude
    FROM point_coordinates WHERE valid
) WHERE city_id IN (SELECT city_id FROM city_ids)
GROUP BY city_id HAVING count(*) > 1
