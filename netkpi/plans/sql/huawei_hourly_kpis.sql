WITH
-- include: huawei_hourly
x AS (SELECT 1)
SELECT * FROM huawei_hourly
