-- needs: snapshot_pair
SELECT language, count(*) FILTER (WHERE in_old) AS existing, count(*) FILTER (WHERE in_new) AS new,
    count(*) AS total, count(*) FILTER (WHERE in_new AND NOT in_old) AS added,
    count(*) FILTER (WHERE in_new AND in_old) AS updated, count(*) FILTER (WHERE in_old AND NOT in_new) AS retained
FROM snapshot_pair GROUP BY language
