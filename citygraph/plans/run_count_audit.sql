SELECT r.snapshot_id, r.language, r.record_count, coalesce(c.n, 0) AS stored_rows,
    coalesce(c.k, 0) AS stored_cities, r.record_count = coalesce(c.k, 0) AS matches
FROM snapshot_runs r
LEFT JOIN (SELECT snapshot_id, language, count(*) AS n, count(DISTINCT city_id) AS k
           FROM city_snapshots GROUP BY snapshot_id, language) c
    ON c.snapshot_id = r.snapshot_id AND c.language = r.language
