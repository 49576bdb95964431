WITH
-- include: access_detail
x AS (SELECT 1)
SELECT 1 AS total, site, tech, period_start_time, sum(vol) AS vol, sum(thrput) AS thrput, avg(user_thrput) AS user_thrput,
       max(ccusers) AS ccusers FROM detail GROUP BY site, tech, period_start_time
UNION ALL
SELECT 2, site, NULL, period_start_time, sum(vol), sum(thrput), avg(user_thrput), max(ccusers) FROM detail
GROUP BY site, period_start_time
