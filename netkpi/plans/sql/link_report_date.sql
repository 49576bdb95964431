WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
per_day AS (SELECT CAST(slot_start AS DATE) AS fecha, count(*) AS n FROM (SELECT DISTINCT slot_start FROM c5) GROUP BY 1)
SELECT fecha FROM per_day ORDER BY n DESC, fecha ASC LIMIT 1
