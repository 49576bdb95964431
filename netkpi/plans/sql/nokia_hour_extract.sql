SELECT source_db, source_table, period_start_time, lncel_id, wcel_id, nrcel_gid, ip_tput_vol_dl_qci_1, ip_tput_vol_dl_qci_2, ip_tput_vol_dl_qci_3, ip_tput_vol_dl_qci_4, ip_tput_vol_dl_qci_5, ip_tput_vol_dl_qci_6, ip_tput_vol_dl_qci_7, ip_tput_vol_dl_qci_8, ip_tput_vol_dl_qci_9, ip_tput_time_dl_qci_1, ip_tput_time_dl_qci_2, ip_tput_time_dl_qci_3, ip_tput_time_dl_qci_4, ip_tput_time_dl_qci_5, ip_tput_time_dl_qci_6, ip_tput_time_dl_qci_7, ip_tput_time_dl_qci_8, ip_tput_time_dl_qci_9, rrc_connected_ue_max, rrc_connected_ue_avg, received_hs_macd_bits, mc_hsdpa_orig_data_pri, mc_hsdpa_orig_data_sec, hsdpa_orig_data, hsdpa_buff_with_data_per_tti, max_hsdpa_users_in_cell, rrc_conn_ue_max, nr_mac_vol_dl, nr_rrc_conn_ue_max FROM nokia_counters
WHERE period_start_time >= TIMESTAMP '2026-03-31 10:00:00' AND period_start_time < TIMESTAMP '2026-03-31 11:00:00'
  AND source_table IN (SELECT source_table FROM nokia_counters
                       WHERE period_start_time >= TIMESTAMP '2026-03-31 11:00:00'
                         AND period_start_time < TIMESTAMP '2026-03-31 12:00:00')
