-- include: nokia_merged
-- include: managed_objects
nk AS (
  SELECT c.site, c.co_name AS cell, upper(c.tech) AS tech, m.co_gid AS enodeid, m.period_start_time,
         CASE WHEN upper(c.tech) = '4G' THEN (coalesce(ip_tput_vol_dl_qci_1, 0) + coalesce(ip_tput_vol_dl_qci_2, 0) + coalesce(ip_tput_vol_dl_qci_3, 0) + coalesce(ip_tput_vol_dl_qci_4, 0) + coalesce(ip_tput_vol_dl_qci_5, 0) + coalesce(ip_tput_vol_dl_qci_6, 0) + coalesce(ip_tput_vol_dl_qci_7, 0) + coalesce(ip_tput_vol_dl_qci_8, 0) + coalesce(ip_tput_vol_dl_qci_9, 0)) / 1000000.0
              ELSE (received_hs_macd_bits + 8 * (mc_hsdpa_orig_data_pri + mc_hsdpa_orig_data_sec)) / 1000.0 END AS vol,
         CASE WHEN upper(c.tech) = '4G' THEN coalesce(rrc_connected_ue_max, 0.0) ELSE max_hsdpa_users_in_cell END AS ccusers,
         hsdpa_orig_data, hsdpa_buff_with_data_per_tti
  FROM merged m JOIN cells c ON m.co_gid = c.co_gid WHERE upper(c.tech) IN ('4G', '3G')),
nokia_kpis AS (
  SELECT site, cell, tech, enodeid, period_start_time, vol, vol / 3600 AS thrput, ccusers,
         CASE WHEN tech = '4G' THEN CASE WHEN ccusers > 0 THEN vol / 3600 / ccusers END
              ELSE CASE WHEN hsdpa_buff_with_data_per_tti > 0 THEN hsdpa_orig_data * 8 * 500 / hsdpa_buff_with_data_per_tti / 1000 END
         END AS user_thrput FROM nk),
