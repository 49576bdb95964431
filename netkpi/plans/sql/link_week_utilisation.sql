WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2026-03-30', DATE '2026-04-06', INTERVAL 1 DAY) t(d)),
-- include: latest_inventory
-- include: link_samples
-- include: clean_5min
week AS (SELECT devif, slot_start, direccion, max(mbps) AS mbps FROM lng GROUP BY ALL),
use AS (SELECT devif, direccion, quantile_cont(mbps, 0.95) AS p95_mbps, max(mbps) AS peak_mbps
        FROM week WHERE mbps IS NOT NULL GROUP BY ALL),
cap AS (SELECT devif, max(capacidad) AS capacidad FROM inv_clean GROUP BY devif)
SELECT use.devif, direccion, capacidad, p95_mbps, peak_mbps, CASE WHEN capacidad > 0 THEN p95_mbps / (1000 * capacidad) END AS utilisation
FROM use LEFT JOIN cap ON use.devif = cap.devif
