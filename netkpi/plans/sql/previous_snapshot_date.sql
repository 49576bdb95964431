SELECT max(snapshot_date) AS previous_date FROM interface_snapshot
WHERE snapshot_date < DATE '2026-04-05' HAVING max(snapshot_date) IS NOT NULL
