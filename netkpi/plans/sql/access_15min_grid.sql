WITH
-- include: nokia_kpis
m AS (SELECT tech, site, cell, enodeid, period_start_time, max(vol) AS vol, max(thrput) AS thrput,
             max(ccusers) AS ccusers, max(user_thrput) AS user_thrput FROM nokia_kpis GROUP BY ALL),
span AS (SELECT tech, site, cell, enodeid, min(period_start_time) AS lo, max(period_start_time) AS hi FROM m GROUP BY ALL),
grid AS (SELECT tech, site, cell, enodeid, unnest(generate_series(lo, hi, INTERVAL 15 MINUTE)) AS period_start_time FROM span),
j AS (SELECT g.*, m.vol, m.thrput, m.ccusers, m.user_thrput FROM grid g LEFT JOIN m
      ON g.tech = m.tech AND g.site = m.site AND g.cell = m.cell AND g.enodeid = m.enodeid
     AND g.period_start_time = m.period_start_time)
SELECT tech, site, cell, enodeid, period_start_time,
       last_value(vol IGNORE NULLS) OVER w AS vol, last_value(thrput IGNORE NULLS) OVER w AS thrput,
       last_value(ccusers IGNORE NULLS) OVER w AS ccusers, last_value(user_thrput IGNORE NULLS) OVER w AS user_thrput
FROM j WINDOW w AS (PARTITION BY tech, site, cell, enodeid ORDER BY period_start_time
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
