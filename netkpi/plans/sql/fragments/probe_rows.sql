r AS (
  SELECT replace(date, ' DST', '') AS d, replace(time, ' DST', '') AS t, *
  FROM twamp_raw
  WHERE date IS NOT NULL AND time IS NOT NULL AND enodeb_name IS NOT NULL AND sender_index IS NOT NULL
    AND max_rtt_delay_ms IS NOT NULL AND min_rtt_delay_ms IS NOT NULL AND rtt_means_ms IS NOT NULL
    AND rx_packets IS NOT NULL AND tx_packets IS NOT NULL),
p AS (
  SELECT CAST(try_strptime(substr(d, 1, 10) || ' ' || t, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS datetime,
         enodeb_name AS enodeb,
         TRY_CAST(trunc(TRY_CAST(sender_index AS DOUBLE)) AS TINYINT) AS twamp_id,
         TRY_CAST(trunc(TRY_CAST(max_rtt_delay_ms AS DOUBLE)) AS INTEGER) AS max_rtt_delay,
         TRY_CAST(trunc(TRY_CAST(min_rtt_delay_ms AS DOUBLE)) AS INTEGER) AS min_rtt_delay,
         TRY_CAST(trunc(TRY_CAST(rtt_means_ms AS DOUBLE)) AS INTEGER) AS rtt_means,
         TRY_CAST(trunc(TRY_CAST(rx_packets AS DOUBLE)) AS SMALLINT) AS rx_packets,
         TRY_CAST(trunc(TRY_CAST(tx_packets AS DOUBLE)) AS SMALLINT) AS tx_packets,
         sender_index, max_rtt_delay_ms, min_rtt_delay_ms, rtt_means_ms, r.rx_packets AS rx_t, r.tx_packets AS tx_t
  FROM r
  WHERE regexp_matches(d, '^\d{4}-\d{2}-\d{2}') AND regexp_matches(t, '^\d{2}:\d{2}$')
    AND try_strptime(t, '%H:%M') IS NOT NULL),
probes AS (
SELECT datetime, enodeb, twamp_id, max_rtt_delay, min_rtt_delay, rtt_means, rx_packets, tx_packets
FROM p
WHERE datetime IS NOT NULL AND twamp_id IS NOT NULL AND max_rtt_delay IS NOT NULL AND min_rtt_delay IS NOT NULL
  AND rtt_means IS NOT NULL AND rx_packets IS NOT NULL AND tx_packets IS NOT NULL
  AND regexp_matches(sender_index, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(max_rtt_delay_ms, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(min_rtt_delay_ms, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(rtt_means_ms, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(rx_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')
  AND regexp_matches(tx_t, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$')),
