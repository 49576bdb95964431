WITH
-- include: huawei_hourly
-- include: nokia_kpis
k AS (
  SELECT 'nokia' AS vendor, site, cell, upper(tech) AS tech, date_trunc('hour', period_start_time) AS h, vol FROM nokia_kpis
  UNION ALL SELECT 'huawei', site, cell, upper(tech), date_trunc('hour', period_start_time), vol FROM huawei_hourly),
rows_ AS (SELECT * FROM k WHERE site IS NOT NULL AND cell IS NOT NULL),
watch AS (SELECT vendor, max(h) AS last_h FROM rows_ GROUP BY vendor),
begun AS (SELECT vendor, site, cell, tech, min(h) AS first_h FROM rows_ WHERE vol > 0 GROUP BY ALL),
active AS (SELECT DISTINCT vendor, site, cell, tech, h FROM rows_ WHERE vol > 0),
grid AS (SELECT c.vendor, c.site, c.cell, c.tech, w.last_h, unnest(generate_series(c.first_h, w.last_h, INTERVAL 1 HOUR)) AS h
         FROM begun c JOIN watch w ON c.vendor = w.vendor),
silent AS (SELECT g.*, g.h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY g.vendor, g.site, g.cell, g.tech ORDER BY g.h) AS run
           FROM grid g ANTI JOIN active a ON g.vendor = a.vendor AND g.site = a.site AND g.cell = a.cell AND g.tech = a.tech AND g.h = a.h)
SELECT vendor, site, cell, tech, CAST(min(h) AS TIMESTAMP) AS first_hour, CAST(max(h) AS TIMESTAMP) AS last_hour, CAST(count(*) AS INTEGER) AS hours, max(h) = last_h AS ongoing
FROM silent GROUP BY vendor, site, cell, tech, run, last_h
