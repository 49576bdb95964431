-- include: nokia_kpis
-- include: huawei_hourly
u AS (SELECT site, cell, tech, period_start_time, vol, thrput, ccusers, user_thrput FROM nokia_kpis
      UNION ALL SELECT site, cell, tech, period_start_time, vol, thrput, ccusers, user_thrput FROM huawei_hourly),
detail AS (SELECT site, cell, upper(tech) AS tech, period_start_time, coalesce(vol, 0.0) AS vol,
                  coalesce(thrput, 0.0) AS thrput, coalesce(ccusers, 0.0) AS ccusers,
                  coalesce(user_thrput, 0.0) AS user_thrput
           FROM u WHERE site IS NOT NULL AND cell IS NOT NULL
             AND period_start_time >= TIMESTAMP '2026-03-31 00:00:00' AND period_start_time < TIMESTAMP '2026-04-01 00:00:00'),
l10 AS (SELECT 10 AS total, cell, max(site) AS site, max(tech) AS tech, '2026-03-31' AS period, sum(vol) AS vol,
               max(thrput) AS thrput, avg(user_thrput) AS user_thrput, max(ccusers) AS ccusers FROM detail GROUP BY cell),
p11 AS (SELECT site, period_start_time, sum(vol) AS vol, sum(thrput) AS thrput, avg(user_thrput) AS ut, sum(ccusers) AS cc
        FROM detail GROUP BY ALL),
p12 AS (SELECT site, tech, period_start_time, sum(vol) AS vol, sum(thrput) AS thrput, avg(user_thrput) AS ut, sum(ccusers) AS cc
        FROM detail GROUP BY ALL),
l1112 AS (SELECT 11 AS total, site, NULL AS tech, '2026-03-31' AS period, sum(vol) AS vol, max(thrput) AS thrput,
                 avg(ut) AS user_thrput, max(cc) AS ccusers FROM p11 GROUP BY site
          UNION ALL
          SELECT 12, site, tech, '2026-03-31', sum(vol), max(thrput), avg(ut), max(cc) FROM p12 GROUP BY site, tech),
p13 AS (SELECT tech, period_start_time, sum(vol) AS vol, sum(thrput) AS thrput, sum(ccusers) AS cc FROM detail GROUP BY ALL),
p14 AS (SELECT period_start_time, sum(vol) AS vol, sum(thrput) AS thrput, sum(ccusers) AS cc FROM detail GROUP BY ALL),
l1314 AS (SELECT 13 AS total, tech, '2026-03-31' AS period, sum(vol) AS vol, max(thrput) AS thrput,
                 CAST(NULL AS DOUBLE) AS user_thrput, sum(cc) AS ccusers FROM p13 GROUP BY tech
          UNION ALL
          SELECT 14, NULL, '2026-03-31', sum(vol), max(thrput), CAST(NULL AS DOUBLE), sum(cc) FROM p14),
