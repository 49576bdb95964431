WITH
-- include: session_rows
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, b, kafka_partition, kafka_offset, pos) AS rn FROM rows_)
SELECT CAST(substr(date_starttime, 1, 10) AS DATE) AS day, nrcells_nrcelllabel AS nr_cell_label, count(*) AS sessions,
       count(DISTINCT imsi) AS subscribers, CAST(coalesce(sum(nrerab_nruplinkvolumebytes), 0) AS BIGINT) AS uplink_bytes,
       CAST(coalesce(sum(nrerab_nrdownlinkvolumebytes), 0) AS BIGINT) AS downlink_bytes,
       CAST(coalesce(sum(nrcells_durationms), 0) AS BIGINT) AS duration_ms, avg(nrcells_medianaveragersrp) AS mean_rsrp
FROM r WHERE rn = 1 GROUP BY ALL
