WITH t AS (SELECT DISTINCT source_table, period_start_time FROM nokia_counters)
SELECT h.source_table, h.period_start_time FROM t h
WHERE EXISTS (SELECT 1 FROM t n WHERE n.source_table = h.source_table
              AND n.period_start_time >= h.period_start_time + INTERVAL 1 HOUR
              AND n.period_start_time < h.period_start_time + INTERVAL 2 HOUR)
