WITH days AS (SELECT DATE '2026-03-31' AS d),
-- include: link_samples
st AS (
  SELECT *, quantile_cont(input_mbps, 0.25) OVER w AS q1i, quantile_cont(input_mbps, 0.75) OVER w AS q3i,
            avg(input_mbps) OVER w AS mi, quantile_cont(output_mbps, 0.25) OVER w AS q1o,
            quantile_cont(output_mbps, 0.75) OVER w AS q3o, avg(output_mbps) OVER w AS mo
  FROM samples WINDOW w AS (PARTITION BY devif))
SELECT devif, ts,
       CASE WHEN input_mbps > q3i + 1.5 * (q3i - q1i) THEN mi ELSE input_mbps END AS input_mbps,
       CASE WHEN output_mbps > q3o + 1.5 * (q3o - q1o) THEN mo ELSE output_mbps END AS output_mbps
FROM st
