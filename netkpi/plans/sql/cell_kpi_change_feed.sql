WITH g AS (SELECT 15 AS minutes),
-- include: huawei_values
-- include: huawei_catalogue
seen AS (SELECT regexp_extract(path, '[^/]*$') AS file_name, min(modified_at) AS seen FROM file_listing GROUP BY ALL),
landed AS (SELECT file_name, CASE WHEN date_trunc('hour', seen) = seen THEN seen ELSE date_trunc('hour', seen) + INTERVAL 1 HOUR END AS run_time FROM seen),
m AS (SELECT l.run_time, c.site, c.cell, c.tech, v.period, v.counter, max(v.value) AS value
      FROM hv v JOIN cat15 c ON v.object_name = c.object_name JOIN landed l ON v.file_name = l.file_name
      WHERE c.site IS NOT NULL AND c.tech IN ('4G', '5G') GROUP BY ALL),
r AS (SELECT run_time, site, cell, tech, period,
             max(CASE WHEN counter = CASE WHEN tech = '4G' THEN 'L.Thrp.bits.DL' ELSE 'N.ThpVol.DL' END THEN value END) AS v,
             max(CASE WHEN counter = CASE WHEN tech = '4G' THEN 'L.Traffic.User.Max' ELSE 'N.User.RRCConn.Max' END THEN value END) AS u
      FROM m GROUP BY ALL),
upto AS (SELECT run_time, site, cell, tech, period,
                max(v) OVER w / CASE WHEN tech = '4G' THEN 1000000.0 ELSE 1000.0 END AS vol, coalesce(max(u) OVER w, 0.0) AS ccusers
         FROM r WINDOW w AS (PARTITION BY site, cell, tech, period ORDER BY run_time)),
steps AS (SELECT *, row_number() OVER w AS n, lag(vol) OVER w AS old_vol, lag(ccusers) OVER w AS old_users
          FROM upto WINDOW w AS (PARTITION BY site, cell, tech, period ORDER BY run_time))
SELECT run_time, site, cell, tech, period AS period_start_time, CASE WHEN n = 1 THEN 'new' ELSE 'corrected' END AS change,
       vol, vol / 900 AS thrput, ccusers, CASE WHEN ccusers > 0 THEN vol / 900 / ccusers END AS user_thrput
FROM steps WHERE n = 1 OR vol IS DISTINCT FROM old_vol OR ccusers IS DISTINCT FROM old_users
