WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: link_samples
x AS (SELECT 1)
SELECT devif, ts,
       coalesce(input_mbps, avg(input_mbps) OVER (PARTITION BY devif)) AS input_mbps,
       coalesce(output_mbps, avg(output_mbps) OVER (PARTITION BY devif)) AS output_mbps
FROM samples
