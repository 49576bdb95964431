WITH f AS (
  SELECT path, CAST(try_strptime(regexp_extract(path, '^links/traffic/(\d{8})\.parquet$', 1), '%Y%m%d') AS DATE) AS file_date
  FROM file_listing WHERE regexp_matches(path, '^links/traffic/\d{8}\.parquet$'))
SELECT path, file_date, CAST(isoyear(file_date) AS INTEGER) AS iso_year, CAST(week(file_date) AS INTEGER) AS iso_week
FROM f WHERE file_date IS NOT NULL AND isoyear(file_date) = 2026 AND week(file_date) = 14
