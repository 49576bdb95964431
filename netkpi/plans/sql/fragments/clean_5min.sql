known AS (SELECT * FROM samples WHERE devif IN (SELECT devif FROM inv_latest WHERE extremo_a IS NOT NULL)),
imputed AS (
  SELECT file_date, devif, ts,
         coalesce(input_mbps, avg(input_mbps) OVER (PARTITION BY file_date, devif)) AS i,
         coalesce(output_mbps, avg(output_mbps) OVER (PARTITION BY file_date, devif)) AS o
  FROM known),
active AS (
  SELECT * FROM imputed WHERE (file_date, devif) IN (
    SELECT (file_date, devif) FROM imputed GROUP BY file_date, devif HAVING avg(greatest(i, o)) > 5)),
stats AS (
  SELECT *, quantile_cont(i, 0.25) OVER w AS q1i, quantile_cont(i, 0.75) OVER w AS q3i, avg(i) OVER w AS mi,
            quantile_cont(o, 0.25) OVER w AS q1o, quantile_cont(o, 0.75) OVER w AS q3o, avg(o) OVER w AS mo
  FROM active WINDOW w AS (PARTITION BY file_date, devif)),
replaced AS (
  SELECT file_date, devif, ts,
         CASE WHEN i > q3i + 1.5 * (q3i - q1i) THEN mi ELSE i END AS i,
         CASE WHEN o > q3o + 1.5 * (q3o - q1o) THEN mo ELSE o END AS o
  FROM stats),
c5 AS (
  SELECT file_date, devif, time_bucket(INTERVAL 5 MINUTE, ts) AS slot_start, max(i) AS input_mbps, max(o) AS output_mbps
  FROM replaced GROUP BY ALL),
lng AS (
  SELECT file_date, devif, slot_start, 'IN' AS direccion, input_mbps AS mbps FROM c5
  UNION ALL SELECT file_date, devif, slot_start, 'OUT', output_mbps FROM c5),
