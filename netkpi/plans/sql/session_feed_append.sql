WITH
-- include: session_rows
x AS (SELECT 1)
SELECT imsi, ltestartcellname, minutesofuse, nrcells_nrcelllabel, nrcells_medianaveragersrp, nrcells_durationms, nrerab_nruplinkvolumebytes, nrerab_nrdownlinkvolumebytes, nrerab_nraverageuplinkthroughput, nrerab_nraveragedownlinkthroughput, nrerab_lteaverageuplinkthroughput, nrerab_lteaveragedownlinkthroughput, nrerab_overallaverageuplinkthroughput, nrerab_overallaveragedownlinkthroughput, date_starttime, id, broker_id FROM rows_
