-- needs: snapshot_pair
SELECT language, city_id, n_city_name AS city_name FROM snapshot_pair WHERE in_new AND NOT in_old
