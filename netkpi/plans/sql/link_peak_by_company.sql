WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
-- include: link_levels
x AS (SELECT 1)
SELECT empresa, instancia_0, direccion, capacidad, bw_mbps FROM levels_out WHERE total = 6
