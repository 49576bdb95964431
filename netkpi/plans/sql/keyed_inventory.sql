WITH
-- include: latest_inventory
x AS (SELECT 1)
SELECT empresa, instancia_0, instancia_1, instancia_2, CASE WHEN no_localidad_a THEN 'unknow' ELSE localidad_a END AS localidad_a, extremo_a, pta_a, descripcion, localidad_b,
       extremo_b, pta_b, capacidad,
       regexp_replace(lower(regexp_replace(extremo_a, '[^A-Za-z0-9]', '', 'g') || regexp_replace(pta_a, '[\s'']', '', 'g')),
                      '[^a-z0-9]+', '&1&', 'g') AS link_key
FROM inv_clean
