inv_v AS (
  SELECT *, CAST(regexp_extract(file_name, '^network_headers_v(\d+)\.csv$', 1) AS HUGEINT) AS v
  FROM link_inventory WHERE regexp_matches(file_name, '^network_headers_v\d+\.csv$')),
inv_latest AS (SELECT * EXCLUDE (v) FROM inv_v WHERE v = (SELECT max(v) FROM inv_v)),
inv_clean AS (
  SELECT devif,
         coalesce(trim(empresa), 'nan') AS empresa, coalesce(trim(instancia_0), 'nan') AS instancia_0,
         coalesce(trim(instancia_1), 'nan') AS instancia_1, coalesce(trim(instancia_2), 'nan') AS instancia_2,
         coalesce(trim(localidad_a), 'nan') AS localidad_a, localidad_a IS NULL AS no_localidad_a, lower(trim(extremo_a)) AS extremo_a,
         trim(replace(lower(pta_a), '''', '')) AS pta_a, coalesce(trim(descripcion), 'nan') AS descripcion,
         coalesce(trim(localidad_b), 'unknow') AS localidad_b, coalesce(lower(trim(extremo_b)), 'unknow') AS extremo_b,
         trim(pta_b) AS pta_b, CAST(capacidad AS DOUBLE) AS capacidad
  FROM inv_latest WHERE extremo_a IS NOT NULL),
