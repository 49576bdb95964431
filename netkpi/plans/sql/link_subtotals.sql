WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
-- include: link_levels
x AS (SELECT 1)
SELECT total, empresa, instancia_0, instancia_1, instancia_2, localidad_a, extremo_a, localidad_b, extremo_b, direccion, capacidad, bw_mbps FROM levels_out 
