WITH v AS (
  SELECT DISTINCT file_name, CAST(regexp_extract(file_name, '^network_headers_v(\d+)\.csv$', 1) AS HUGEINT) AS n
  FROM link_inventory WHERE regexp_matches(file_name, '^network_headers_v\d+\.csv$'))
SELECT file_name, CAST(n AS INTEGER) AS version FROM v WHERE n = (SELECT max(n) FROM v)
