c AS (SELECT *, CASE
        WHEN segment_start_time IS NULL OR segment_end_time IS NULL OR imsi IS NULL OR lte_start_cell_name IS NULL
             OR nr_cells IS NULL OR len(nr_cells) = 0 THEN 'missing_field'
        WHEN NOT regexp_matches(lower(lte_start_cell_name), '^\d{2}') THEN 'bad_cell'
        WHEN NOT regexp_matches(imsi, '^\d') THEN 'bad_imsi'
        WHEN len(list_filter(nr_cells, lambda x: x.duration_ms > 50000000)) > 0 THEN 'duration_cap' END AS reason
      FROM session_feed),
e AS (SELECT *, unnest(nr_cells) AS cell, generate_subscripts(nr_cells, 1) AS pos FROM c WHERE reason IS NULL),
rows_ AS (SELECT kafka_timestamp, broker_id AS b, kafka_partition, kafka_offset, pos,
    imsi, lte_start_cell_name AS ltestartcellname, minutes_of_use AS minutesofuse,
    cell.nr_cell_label AS nrcells_nrcelllabel, cell.median_average_rsrp AS nrcells_medianaveragersrp,
    cell.duration_ms AS nrcells_durationms,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].nr_uplink_volume_bytes, 0) ELSE 0 END AS nrerab_nruplinkvolumebytes,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].nr_downlink_volume_bytes, 0) ELSE 0 END AS nrerab_nrdownlinkvolumebytes,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].nr_average_uplink_throughput, 0) ELSE 0 END AS nrerab_nraverageuplinkthroughput,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].nr_average_downlink_throughput, 0) ELSE 0 END AS nrerab_nraveragedownlinkthroughput,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].lte_average_uplink_throughput, 0) ELSE 0 END AS nrerab_lteaverageuplinkthroughput,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].lte_average_downlink_throughput, 0) ELSE 0 END AS nrerab_lteaveragedownlinkthroughput,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].overall_average_uplink_throughput, 0) ELSE 0 END AS nrerab_overallaverageuplinkthroughput,
    CASE WHEN pos = 1 THEN coalesce(nr_erab[1].overall_average_downlink_throughput, 0) ELSE 0 END AS nrerab_overallaveragedownlinkthroughput,
    strftime(epoch_ms(segment_start_time), '%Y-%m-%d %H:%M:%S') || '+0000' AS date_starttime,
    coalesce(cell.nr_cell_label, '') || '-' || imsi || '-' || CAST(segment_start_time AS VARCHAR) AS id,
    CAST(broker_id AS VARCHAR) AS broker_id
  FROM e),
