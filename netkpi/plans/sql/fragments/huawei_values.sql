hv AS (
  SELECT h.file_name, h.object_name, CAST(try_strptime(h.result_time, '%Y-%m-%d %H:%M') AS TIMESTAMP) AS period, n.counter,
         CASE WHEN regexp_matches(h.value, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(h.value) AS DOUBLE) END AS value
  FROM huawei_counters h JOIN (SELECT DISTINCT counter_id, counter FROM counter_dictionary WHERE counter_id IS NOT NULL) n
    ON h.counter_id = n.counter_id
  WHERE regexp_matches(h.file_name, '^HOST\d+_pmresult_\d+_\d+_\d{12}_\d{12}\.csv\.gz$')
    AND regexp_extract(h.file_name, '^HOST\d+_pmresult_(\d+)_(\d+)_', 2) = CAST((SELECT minutes FROM g) AS VARCHAR)
    AND CAST(regexp_extract(h.file_name, '^HOST\d+_pmresult_(\d+)_', 1) AS BIGINT) IN (SELECT table_id FROM counter_dictionary)
    AND regexp_matches(h.result_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$')
    AND try_strptime(h.result_time, '%Y-%m-%d %H:%M') IS NOT NULL),
