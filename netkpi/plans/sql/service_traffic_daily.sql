WITH days AS (SELECT DISTINCT file_date AS d FROM link_traffic),
-- include: link_samples
st AS (
  SELECT *, quantile_cont(input_mbps, 0.25) OVER w AS q1i, quantile_cont(input_mbps, 0.75) OVER w AS q3i,
            avg(input_mbps) OVER w AS mi, quantile_cont(output_mbps, 0.25) OVER w AS q1o,
            quantile_cont(output_mbps, 0.75) OVER w AS q3o, avg(output_mbps) OVER w AS mo
  FROM samples WINDOW w AS (PARTITION BY file_date, devif)),
smooth AS (
  SELECT devif, time_bucket(INTERVAL 5 MINUTE, ts) AS slot,
         CASE WHEN input_mbps > q3i + 1.5 * (q3i - q1i) THEN mi ELSE input_mbps END AS i,
         CASE WHEN output_mbps > q3o + 1.5 * (q3o - q1o) THEN mo ELSE output_mbps END AS o
  FROM st),
series AS (
  SELECT devif, slot, CAST(slot AS DATE) AS day, 'IN' AS direccion, max(i) AS mbps FROM smooth GROUP BY ALL HAVING max(i) IS NOT NULL
  UNION ALL
  SELECT devif, slot, CAST(slot AS DATE), 'OUT', max(o) FROM smooth GROUP BY ALL HAVING max(o) IS NOT NULL),
listed AS (
  SELECT snapshot_date, devif, operador, lower(ifalias) AS alias FROM interface_snapshot
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, devif ORDER BY operador NULLS LAST, ifalias NULLS LAST) = 1),
labels AS (
  SELECT snapshot_date, devif, operador,
         CASE WHEN regexp_matches(alias, '^#(ssip|isp|acceso|ntwk|mpls|tv|iptv)')
              THEN regexp_extract(alias, '^#(ssip|isp|acceso|ntwk|mpls|tv|iptv)', 1)
              WHEN starts_with(alias, 'bbolt_') THEN 'bbolt' WHEN contains(alias, 'cache') THEN 'cache' ELSE 'other' END AS service
  FROM listed),
in_force AS (
  SELECT day, max(snapshot_date) AS snapshot_date
  FROM (SELECT DISTINCT day FROM series) LEFT JOIN (SELECT DISTINCT snapshot_date FROM interface_snapshot) ON snapshot_date <= day
  GROUP BY day),
classed AS (
  SELECT s.*, CASE WHEN l.devif IS NULL THEN 'unknow' ELSE l.operador END AS operador,
         CASE WHEN l.devif IS NULL THEN 'unknow' ELSE l.service END AS service
  FROM series s JOIN in_force f ON s.day = f.day LEFT JOIN labels l ON l.snapshot_date = f.snapshot_date AND l.devif = s.devif),
counts AS (SELECT day, operador, service, direccion, count(DISTINCT devif) AS interfaces FROM classed GROUP BY ALL),
sums AS (SELECT day, operador, service, direccion, slot, sum(mbps) AS mbps FROM classed GROUP BY ALL),
peaks AS (SELECT day, operador, service, direccion, max(mbps) AS bw_mbps FROM sums GROUP BY ALL)
SELECT p.*, c.interfaces
FROM peaks p JOIN counts c ON p.day = c.day AND p.operador IS NOT DISTINCT FROM c.operador AND p.service = c.service AND p.direccion = c.direccion
