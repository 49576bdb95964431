WITH
-- include: probe_rows
m AS (SELECT DISTINCT * FROM probes)
SELECT CAST(datetime AS DATE) AS day, enodeb, twamp_id, count(*) AS n_samples, avg(rtt_means) AS rtt_mean_ms,
       min(min_rtt_delay) AS rtt_min_ms, max(max_rtt_delay) AS rtt_max_ms,
       CASE WHEN sum(tx_packets) > 0 THEN 1 - CAST(sum(rx_packets) AS DOUBLE) / sum(tx_packets) END AS loss_ratio
FROM m GROUP BY ALL
