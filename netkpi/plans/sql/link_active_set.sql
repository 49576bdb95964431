WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: link_samples
m AS (SELECT devif, avg(greatest(input_mbps, output_mbps)) AS mean_max_mbps FROM samples GROUP BY devif)
SELECT devif, mean_max_mbps, coalesce(mean_max_mbps > 5, false) AS active FROM m
