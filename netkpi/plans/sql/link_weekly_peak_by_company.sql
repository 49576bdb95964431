WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-03-30', DATE '2026-04-06', INTERVAL 1 DAY) t(d)),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
-- include: link_levels
x AS (SELECT 1)
SELECT empresa, instancia_0, direccion, capacidad, bw_mbps FROM levels_out WHERE total = 6
