-- needs: snapshot_pair
SELECT language, city_id, o_city_name AS city_name FROM snapshot_pair WHERE in_old AND NOT in_new
