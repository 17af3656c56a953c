-- One more than every snapshot id present, committed or not.
SELECT coalesce(greatest((SELECT max(snapshot_id) FROM city_snapshots),
                         (SELECT max(snapshot_id) FROM snapshot_runs)), 0) + 1 AS id
