merged AS (SELECT coalesce(lncel_id, wcel_id, nrcel_gid) AS co_gid, period_start_time, max(ip_tput_vol_dl_qci_1) AS ip_tput_vol_dl_qci_1, max(ip_tput_vol_dl_qci_2) AS ip_tput_vol_dl_qci_2, max(ip_tput_vol_dl_qci_3) AS ip_tput_vol_dl_qci_3, max(ip_tput_vol_dl_qci_4) AS ip_tput_vol_dl_qci_4, max(ip_tput_vol_dl_qci_5) AS ip_tput_vol_dl_qci_5, max(ip_tput_vol_dl_qci_6) AS ip_tput_vol_dl_qci_6, max(ip_tput_vol_dl_qci_7) AS ip_tput_vol_dl_qci_7, max(ip_tput_vol_dl_qci_8) AS ip_tput_vol_dl_qci_8, max(ip_tput_vol_dl_qci_9) AS ip_tput_vol_dl_qci_9, max(ip_tput_time_dl_qci_1) AS ip_tput_time_dl_qci_1, max(ip_tput_time_dl_qci_2) AS ip_tput_time_dl_qci_2, max(ip_tput_time_dl_qci_3) AS ip_tput_time_dl_qci_3, max(ip_tput_time_dl_qci_4) AS ip_tput_time_dl_qci_4, max(ip_tput_time_dl_qci_5) AS ip_tput_time_dl_qci_5, max(ip_tput_time_dl_qci_6) AS ip_tput_time_dl_qci_6, max(ip_tput_time_dl_qci_7) AS ip_tput_time_dl_qci_7, max(ip_tput_time_dl_qci_8) AS ip_tput_time_dl_qci_8, max(ip_tput_time_dl_qci_9) AS ip_tput_time_dl_qci_9, max(rrc_connected_ue_max) AS rrc_connected_ue_max, max(rrc_connected_ue_avg) AS rrc_connected_ue_avg, max(received_hs_macd_bits) AS received_hs_macd_bits, max(mc_hsdpa_orig_data_pri) AS mc_hsdpa_orig_data_pri, max(mc_hsdpa_orig_data_sec) AS mc_hsdpa_orig_data_sec, max(hsdpa_orig_data) AS hsdpa_orig_data, max(hsdpa_buff_with_data_per_tti) AS hsdpa_buff_with_data_per_tti, max(max_hsdpa_users_in_cell) AS max_hsdpa_users_in_cell, max(rrc_conn_ue_max) AS rrc_conn_ue_max, max(nr_mac_vol_dl) AS nr_mac_vol_dl, max(nr_rrc_conn_ue_max) AS nr_rrc_conn_ue_max
  FROM nokia_counters WHERE coalesce(lncel_id, wcel_id, nrcel_gid) IS NOT NULL GROUP BY 1, 2),
