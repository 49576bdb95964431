SELECT co_gid, source_db, co_name, CASE WHEN regexp_matches(co_name, '^(\d+)([ispISP])?.*(\d{3})') THEN regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 1) || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 2) || '_' || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 3) WHEN regexp_matches(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})') THEN regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 1) || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 2) || '_' || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 3) ELSE 'unknow' END AS site_hourly, CASE WHEN regexp_matches(co_name, '^(\d+)([ispISP])?.*(\d{3})') THEN regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 1) || lower(regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 2)) || '_' || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 3) WHEN regexp_matches(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})') THEN regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 1) || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 2) || '_' || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 3) ELSE 'unknow' END AS site_daily
FROM managed_objects WHERE co_name IS NOT NULL
