WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: link_samples
x AS (SELECT 1)
SELECT devif, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, max(input_mbps) AS input_mbps,
       max(output_mbps) AS output_mbps
FROM samples GROUP BY ALL
