WITH
-- include: huawei_catalogue
r AS (SELECT granularity_period, object_name, count(*) AS n FROM huawei_counters GROUP BY ALL)
SELECT granularity_period, count(*) FILTER (WHERE c.site IS NULL) AS n_objects,
       CAST(coalesce(sum(n) FILTER (WHERE c.site IS NULL), 0) AS BIGINT) AS n_rows
FROM r JOIN cat15 c ON r.object_name = c.object_name GROUP BY granularity_period
