WITH
-- include: latest_inventory
i AS (SELECT DISTINCT devif FROM inv_latest WHERE extremo_a IS NOT NULL AND devif IS NOT NULL),
s AS (SELECT DISTINCT devif FROM interface_snapshot WHERE snapshot_date = (SELECT max(snapshot_date) FROM interface_snapshot)),
rates AS (SELECT devif, input AS rate FROM link_traffic UNION ALL SELECT devif, output FROM link_traffic),
t AS (SELECT devif, max(CASE WHEN NOT isnan(rate) AND rate >= 0 THEN rate END) / 1000000.0 AS peak_mbps FROM rates GROUP BY devif),
d AS (SELECT devif FROM i UNION SELECT devif FROM s UNION SELECT devif FROM t),
f AS (SELECT d.devif, d.devif IN (SELECT devif FROM i) AS in_inventory, d.devif IN (SELECT devif FROM s) AS in_snapshot,
             d.devif IN (SELECT devif FROM t) AS has_traffic, t.peak_mbps FROM d LEFT JOIN t ON d.devif = t.devif)
SELECT * FROM f WHERE NOT (in_inventory AND in_snapshot AND has_traffic)
