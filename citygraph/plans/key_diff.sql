-- needs: snapshot_pair
SELECT language, city_id,
    CASE WHEN in_old AND in_new THEN 'updated' WHEN in_new THEN 'added' ELSE 'retained' END AS status
FROM snapshot_pair
