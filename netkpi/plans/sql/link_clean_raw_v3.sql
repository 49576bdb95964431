WITH
-- include: latest_inventory
s AS (
  SELECT devif, CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(input) THEN NULL ELSE input / 1000000.0 END AS i,
         CASE WHEN isnan(output) THEN NULL ELSE output / 1000000.0 END AS o
  FROM link_traffic
  WHERE file_date = DATE '2026-03-31' AND devif IN (SELECT devif FROM inv_latest) AND ifadmin = 1
    AND devname IS DISTINCT FROM 'nan' AND ifalias IS DISTINCT FROM 'nan' AND ifname IS DISTINCT FROM 'nan'
    AND regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
act AS (SELECT * FROM s WHERE devif IN (SELECT devif FROM s GROUP BY devif HAVING avg(greatest(i, o)) > 5)),
st AS (SELECT *, quantile_cont(i, 0.25) OVER w AS q1i, quantile_cont(i, 0.75) OVER w AS q3i, trunc(avg(i) OVER w) AS mi,
              quantile_cont(o, 0.25) OVER w AS q1o, quantile_cont(o, 0.75) OVER w AS q3o, trunc(avg(o) OVER w) AS mo
       FROM act WINDOW w AS (PARTITION BY devif)),
r AS (SELECT devif, ts, CASE WHEN i > q3i + 1.5 * (q3i - q1i) THEN mi ELSE i END AS i,
             CASE WHEN o > q3o + 1.5 * (q3o - q1o) THEN mo ELSE o END AS o FROM st)
SELECT devif, ts, max(i) AS input_mbps, max(o) AS output_mbps FROM r GROUP BY devif, ts
