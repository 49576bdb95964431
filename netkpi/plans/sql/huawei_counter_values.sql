WITH g AS (SELECT 15 AS minutes),
-- include: huawei_values
x AS (SELECT 1)
SELECT file_name, object_name, period, counter, value FROM hv
