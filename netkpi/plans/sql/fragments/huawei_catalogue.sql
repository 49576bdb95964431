cat15_o AS (SELECT DISTINCT object_name FROM huawei_counters),
cat15_c AS (SELECT object_name, regexp_extract(lower(object_name), '.*cell name=([0-9a-z_-]+_[345]g_[0-9a-z_-]+).*enodeb +id=(\d+)', 1) || regexp_extract(lower(object_name), '.*label=([0-9a-z_-]+_3g_[0-9a-z_-]+)', 1) || regexp_extract(lower(object_name), '.*gnode.*function +name=([0-9a-z_-]+)', 1) AS cell,
       CAST(nullif(regexp_extract(lower(object_name), '.*cell name=([0-9a-z_-]+_[345]g_[0-9a-z_-]+).*enodeb +id=(\d+)', 2), '') AS BIGINT) AS enodeid FROM cat15_o),
cat15 AS (SELECT object_name, cell, enodeid, CASE WHEN regexp_matches(cell, '^\d+[isp]?_\d{3}_[a-z0-9]+_[a-z0-9]+-\d+') THEN split_part(cell, '_', 1) || '_' || split_part(cell, '_', 2) WHEN regexp_matches(cell, '^l\d+va\d+_\d+') THEN split_part(cell, '_', 1) WHEN regexp_matches(cell, '^m[a-zA-Z0-9]+_\d+_[a-zA-Z0-9]+_[a-zA-Z0-9]+-\d+') THEN split_part(cell, '_', 1) || '_' || split_part(cell, '_', 2) WHEN regexp_matches(cell, '^(toy|sae)_huawei[a-z0-9]+_[a-z0-9]+-\d+') THEN split_part(cell, '_', 1) || '_' || split_part(cell, '_', 2) WHEN regexp_matches(cell, '^\d\d_\d{3}_5g') THEN split_part(cell, '_', 1) || '_' || split_part(cell, '_', 2) END AS site, CASE WHEN regexp_matches(cell, '^\d+[isp]?_\d{3}_[a-z0-9]+_[a-z0-9]+-\d+') THEN upper(split_part(cell, '_', 3)) WHEN regexp_matches(cell, '^l\d+va\d+_\d+') THEN '4G' WHEN regexp_matches(cell, '^m[a-zA-Z0-9]+_\d+_[a-zA-Z0-9]+_[a-zA-Z0-9]+-\d+') THEN upper(split_part(cell, '_', 3)) WHEN regexp_matches(cell, '^(toy|sae)_huawei[a-z0-9]+_[a-z0-9]+-\d+') THEN '4G' WHEN regexp_matches(cell, '^\d\d_\d{3}_5g') THEN '5G' END AS tech FROM cat15_c),
