WITH g AS (SELECT 15 AS minutes),
-- include: huawei_values
-- include: huawei_catalogue
m AS (SELECT c.site, c.cell, c.tech, v.period, v.counter, max(v.value) AS value
      FROM hv v JOIN cat15 c ON v.object_name = c.object_name WHERE c.site IS NOT NULL GROUP BY ALL),
k AS (SELECT site, cell, tech, period,
             CASE WHEN tech = '4G' THEN max(CASE WHEN counter = 'L.Thrp.bits.DL' THEN value END) / 1000000.0
                  ELSE max(CASE WHEN counter = 'N.ThpVol.DL' THEN value END) / 1000.0 END AS vol,
             coalesce(CASE WHEN tech = '4G' THEN max(CASE WHEN counter = 'L.Traffic.User.Max' THEN value END)
                           ELSE max(CASE WHEN counter = 'N.User.RRCConn.Max' THEN value END) END, 0.0) AS ccusers
      FROM m WHERE tech IN ('4G', '5G') GROUP BY site, cell, tech, period)
SELECT site, cell, tech, period AS period_start_time, vol, vol / 900 AS thrput, ccusers,
       CASE WHEN ccusers > 0 THEN vol / 900 / ccusers END AS user_thrput FROM k
