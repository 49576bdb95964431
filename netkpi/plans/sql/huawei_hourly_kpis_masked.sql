WITH
-- include: huawei_hourly
d AS (SELECT * FROM huawei_hourly WHERE CAST(period_start_time AS DATE) = DATE '2026-03-31'),
q AS (SELECT *, quantile_cont(thrput, 0.9) OVER (PARTITION BY site, cell, tech, enodeid) AS q FROM d)
SELECT site, cell, tech, enodeid, period_start_time, vol, CASE WHEN thrput > q THEN NULL ELSE thrput END AS thrput,
       ccusers, user_thrput FROM q
