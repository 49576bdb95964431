WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
x AS (SELECT 1)
SELECT devif, slot_start, input_mbps, output_mbps FROM c5
