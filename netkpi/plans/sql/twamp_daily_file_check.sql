WITH p AS (
  SELECT 'R' || regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_R(\d+)_(\d{8})', 1) AS region,
         CAST(try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_R(\d+)_(\d{8})', 2), '%Y%m%d') AS DATE) AS day
  FROM file_listing WHERE starts_with(path, 'twamp/') AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '_R\d+_\d{8}')),
g AS (SELECT region, CAST(d AS DATE) AS day FROM (SELECT DISTINCT region FROM p),
      range(DATE '2026-03-30', DATE '2026-04-06', INTERVAL 1 DAY) t(d)),
c AS (SELECT region, day, count(*) AS n FROM p WHERE day IS NOT NULL GROUP BY ALL)
SELECT g.region, g.day, CAST(coalesce(c.n, 0) AS INTEGER) AS n_files
FROM g LEFT JOIN c ON g.region = c.region AND g.day = c.day WHERE coalesce(c.n, 0) <> 1
