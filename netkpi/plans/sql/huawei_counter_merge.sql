WITH g AS (SELECT 15 AS minutes),
-- include: huawei_values
-- include: huawei_catalogue
x AS (SELECT 1)
SELECT c.site, c.cell, c.tech, v.period, v.counter, max(v.value) AS value
FROM hv v JOIN cat15 c ON v.object_name = c.object_name WHERE c.site IS NOT NULL GROUP BY ALL
