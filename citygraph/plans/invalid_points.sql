-- needs: point_coordinates, city_ids
SELECT DISTINCT subject, object,
    CASE WHEN NOT valid THEN 'unparsable' ELSE 'out_of_range' END AS reason
FROM point_coordinates
WHERE regexp_extract(subject, '[^/]*$') IN (SELECT city_id FROM city_ids)
    AND (NOT valid OR abs(latitude) > 90 OR abs(longitude) > 180)
