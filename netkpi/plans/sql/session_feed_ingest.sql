WITH
-- include: session_rows
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp, b, kafka_partition, kafka_offset, pos) AS rn FROM rows_)
SELECT imsi, ltestartcellname, minutesofuse, nrcells_nrcelllabel, nrcells_medianaveragersrp, nrcells_durationms, nrerab_nruplinkvolumebytes, nrerab_nrdownlinkvolumebytes, nrerab_nraverageuplinkthroughput, nrerab_nraveragedownlinkthroughput, nrerab_lteaverageuplinkthroughput, nrerab_lteaveragedownlinkthroughput, nrerab_overallaverageuplinkthroughput, nrerab_overallaveragedownlinkthroughput, date_starttime, id, broker_id FROM r WHERE rn = 1
