g AS (SELECT 60 AS minutes),
-- include: huawei_values
-- include: huawei_catalogue_hourly
hk AS (
  SELECT c.site, c.cell, c.tech, c.enodeid, v.period AS period_start_time,
         max(CASE WHEN v.counter = 'L.Thrp.bits.DL' THEN v.value END) / 1000000.0 AS vol,
         max(CASE WHEN v.counter = 'L.Traffic.User.Max' THEN v.value END) AS ccusers
  FROM hv v JOIN cat60 c ON v.object_name = c.object_name WHERE c.site IS NOT NULL GROUP BY ALL),
huawei_hourly AS (
  SELECT site, cell, tech, enodeid, period_start_time, vol, vol / 3600 AS thrput, ccusers,
         CASE WHEN ccusers > 0 THEN vol / 3600 / ccusers END AS user_thrput FROM hk),
