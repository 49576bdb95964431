WITH p AS (
  SELECT path, CAST(try_strptime(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '_R(\d+)_(\d{8})', 2), '%Y%m%d') AS DATE) AS file_date
  FROM file_listing WHERE starts_with(path, 'twamp/') AND regexp_matches(regexp_extract(path, '([^/]*)$', 1), '_R\d+_\d{8}'))
SELECT path, file_date, CAST(row_number() OVER (ORDER BY file_date, path) AS INTEGER) AS rank
FROM p WHERE file_date IS NOT NULL AND file_date < DATE '2026-03-29'
