WITH
-- include: nokia_kpis
-- include: huawei_hourly
-- include: probe_rows
u AS (SELECT site, cell, period_start_time, vol, ccusers, user_thrput FROM nokia_kpis
      UNION ALL SELECT site, cell, period_start_time, vol, ccusers, user_thrput FROM huawei_hourly),
hours AS (
  SELECT site, period_start_time, CAST(period_start_time AS DATE) AS day, sum(coalesce(vol, 0)) AS vol,
         sum(coalesce(ccusers, 0)) AS users, avg(coalesce(user_thrput, 0)) AS thrput
  FROM u WHERE site IS NOT NULL AND cell IS NOT NULL GROUP BY ALL),
busy AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY day, site ORDER BY vol DESC, period_start_time) = 1),
days AS (SELECT day, site, sum(vol) AS vol FROM hours GROUP BY ALL),
once AS (SELECT DISTINCT * FROM probes),
quality AS (
  SELECT CAST(datetime AS DATE) AS day, lower(enodeb) AS probe, avg(rtt_means) AS rtt_mean_ms,
         CASE WHEN sum(tx_packets) > 0 THEN 1 - CAST(sum(rx_packets) AS DOUBLE) / sum(tx_packets) END AS loss_ratio
  FROM once GROUP BY ALL)
SELECT d.day, d.site, d.vol, b.period_start_time AS busy_hour, b.users AS busy_ccusers, b.thrput AS busy_user_thrput,
       q.rtt_mean_ms, q.loss_ratio
FROM days d JOIN busy b ON d.day = b.day AND d.site = b.site
LEFT JOIN quality q ON q.day = d.day AND q.probe = lower(d.site || '_ENB')
