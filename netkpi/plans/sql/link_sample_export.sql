WITH t AS (
  SELECT devif, CAST(try_strptime(time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS lt, input, output
  FROM link_traffic
  WHERE file_date = DATE '2026-03-31' AND ifadmin = 1 AND ifoper = 1 AND ifalias IS NOT NULL
    AND regexp_matches(lower(ifalias), '^(bbolt_|#(ssip|isp|acceso|ntwk|mpls|tv|iptv)|.*(cache|pe\d|ink_[a-z]+_\d))')
    AND regexp_matches(time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'))
SELECT CAST(devif AS INTEGER) AS devif, timezone('America/Santiago', lt) AS datetime,
       CAST(trunc(greatest(input, 0)) AS BIGINT) AS input, CAST(trunc(greatest(output, 0)) AS BIGINT) AS output,
       CAST(devif AS VARCHAR) || '-' || strftime(lt, '%Y%m%d%H%M%S') AS id
FROM t
WHERE lt IS NOT NULL AND input IS NOT NULL AND output IS NOT NULL AND NOT isnan(input) AND NOT isnan(output)
  AND devif BETWEEN -2147483648 AND 2147483647
