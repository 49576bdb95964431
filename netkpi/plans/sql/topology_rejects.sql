WITH
-- include: managed_objects
r AS (SELECT CASE WHEN tech IS NULL THEN 'no_technology' WHEN site_daily = 'unknow' THEN 'no_site' END AS reason
      FROM mot WHERE co_name IS NOT NULL),
names(reason) AS (VALUES ('no_technology'), ('no_site'))
SELECT names.reason, CAST(count(r.reason) AS BIGINT) AS n_objects FROM names LEFT JOIN r ON names.reason = r.reason
GROUP BY names.reason
