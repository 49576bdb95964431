samples AS (
  SELECT file_date, devif, CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS ts,
         CASE WHEN isnan(input) OR input < 0 THEN NULL ELSE input / 1000000.0 END AS input_mbps,
         CASE WHEN isnan(output) OR output < 0 THEN NULL ELSE output / 1000000.0 END AS output_mbps
  FROM link_traffic
  WHERE file_date IN (SELECT d FROM days) AND regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
    AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
