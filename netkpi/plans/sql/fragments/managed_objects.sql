mo AS (SELECT *, list_transform(list_filter(string_split(co_dn, '/')[2:], lambda s: contains(s, '-')),
                                lambda s: split_part(s, '-', 1)) AS cls,
              CASE WHEN regexp_matches(co_name, '^(\d+)([ispISP])?.*(\d{3})') THEN regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 1) || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 2) || '_' || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 3) WHEN regexp_matches(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})') THEN regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 1) || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 2) || '_' || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 3) ELSE 'unknow' END AS site_hourly,
              CASE WHEN regexp_matches(co_name, '^(\d+)([ispISP])?.*(\d{3})') THEN regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 1) || lower(regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 2)) || '_' || regexp_extract(co_name, '^(\d+)([ispISP])?.*(\d{3})', 3) WHEN regexp_matches(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})') THEN regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 1) || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 2) || '_' || regexp_extract(co_name, '^([A-Z]+)(\d+)?[A-Z_](\d{3})', 3) ELSE 'unknow' END AS site_daily
       FROM managed_objects WHERE co_dn IS NOT NULL),
mot AS (SELECT *, CASE WHEN list_contains(cls, 'BSC') THEN '2G' WHEN list_contains(cls, 'RNC') THEN '3G'
                       WHEN list_contains(cls, 'NRBTS') THEN '5G' WHEN list_contains(cls, 'MRBTS') THEN '4G' END AS tech
        FROM mo),
cells AS (SELECT co_gid, arg_min(site_hourly, source_db) AS site, arg_min(co_name, source_db) AS co_name,
                 arg_min(tech, source_db) AS tech
          FROM mot WHERE co_name IS NOT NULL AND tech IS NOT NULL AND site_hourly <> 'unknow'
            AND NOT starts_with(site_hourly, '730')
            AND (list_contains(cls, 'NRCEL') OR list_contains(cls, 'LNCEL') OR list_contains(cls, 'WCEL'))
          GROUP BY co_gid),
