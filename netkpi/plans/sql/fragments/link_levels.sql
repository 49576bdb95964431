week_lng AS (SELECT devif, slot_start, direccion, max(mbps) AS mbps FROM lng GROUP BY ALL),
inv_levels AS (SELECT * REPLACE (CASE WHEN no_localidad_a THEN 'unknow' ELSE localidad_a END AS localidad_a) FROM inv_clean),
j AS (SELECT inv.*, l.slot_start, l.direccion, l.mbps FROM inv_levels inv JOIN week_lng l ON inv.devif = l.devif),
capr AS (SELECT inv.*, d.direccion FROM inv_levels inv JOIN (SELECT DISTINCT devif, direccion FROM week_lng) d
         ON inv.devif = d.devif),
lv(total, g) AS (VALUES
  (1, 'e,i1,i2,la,ea'), (2, 'e,i1,i2'), (3, 'e,i1'), (4, 'i1,i2'), (5, 'e,i1,i2,la'), (6, 'e'), (7, ''),
  (8, 'i1'), (9, 'i1,i2'), (101, 'i1,i2,ea,eb'), (102, 'i1,i2,ea,lb'), (103, 'i1,i2,ea,eb'),
  (104, 'e,i1,i2,ea,lb'), (105, 'e,i1,i2,lb'), (106, 'i1,i2,ea,eb'), (107, 'i1,i2,eb'), (108, 'e,i1,i2,eb')),
lvk AS (SELECT total, list_contains(string_split(g, ','), 'e') AS ke, list_contains(string_split(g, ','), 'i1') AS ki1,
               list_contains(string_split(g, ','), 'i2') AS ki2, list_contains(string_split(g, ','), 'la') AS kla,
               list_contains(string_split(g, ','), 'ea') AS kea, list_contains(string_split(g, ','), 'lb') AS klb,
               list_contains(string_split(g, ','), 'eb') AS keb FROM lv),
jk AS (SELECT lvk.total, j.direccion, j.instancia_0, CASE WHEN ke THEN j.empresa END AS empresa,
              CASE WHEN ki1 THEN j.instancia_1 END AS instancia_1, CASE WHEN ki2 THEN j.instancia_2 END AS instancia_2,
              CASE WHEN kla THEN j.localidad_a END AS localidad_a, CASE WHEN kea THEN j.extremo_a END AS extremo_a,
              CASE WHEN klb THEN j.localidad_b END AS localidad_b, CASE WHEN keb THEN j.extremo_b END AS extremo_b,
              j.slot_start, j.mbps
       FROM j, lvk
       WHERE NOT (klb AND j.localidad_b = 'unknow') AND NOT (keb AND j.extremo_b = 'unknow')),
ck AS (SELECT lvk.total, c.direccion, c.instancia_0, CASE WHEN ke THEN c.empresa END AS empresa,
              CASE WHEN ki1 THEN c.instancia_1 END AS instancia_1, CASE WHEN ki2 THEN c.instancia_2 END AS instancia_2,
              CASE WHEN kla THEN c.localidad_a END AS localidad_a, CASE WHEN kea THEN c.extremo_a END AS extremo_a,
              CASE WHEN klb THEN c.localidad_b END AS localidad_b, CASE WHEN keb THEN c.extremo_b END AS extremo_b,
              c.capacidad
       FROM capr c, lvk
       WHERE NOT (klb AND c.localidad_b = 'unknow') AND NOT (keb AND c.extremo_b = 'unknow')),
per_slot AS (SELECT total, direccion, instancia_0, empresa, instancia_1, instancia_2, localidad_a, extremo_a,
                    localidad_b, extremo_b, slot_start, coalesce(sum(mbps), 0) AS s FROM jk GROUP BY ALL),
bw AS (SELECT total, direccion, instancia_0, empresa, instancia_1, instancia_2, localidad_a, extremo_a,
              localidad_b, extremo_b, max(s) AS bw_mbps FROM per_slot GROUP BY ALL),
cap AS (SELECT total, direccion, instancia_0, empresa, instancia_1, instancia_2, localidad_a, extremo_a,
               localidad_b, extremo_b, coalesce(sum(capacidad), 0) AS capacidad FROM ck GROUP BY ALL),
levels_out AS (
  SELECT bw.total, bw.empresa, bw.instancia_0, bw.instancia_1, bw.instancia_2, bw.localidad_a, bw.extremo_a,
         bw.localidad_b, bw.extremo_b, bw.direccion, cap.capacidad, bw.bw_mbps
  FROM bw JOIN cap ON bw.total = cap.total AND bw.direccion = cap.direccion AND bw.instancia_0 = cap.instancia_0
   AND bw.empresa IS NOT DISTINCT FROM cap.empresa AND bw.instancia_1 IS NOT DISTINCT FROM cap.instancia_1
   AND bw.instancia_2 IS NOT DISTINCT FROM cap.instancia_2 AND bw.localidad_a IS NOT DISTINCT FROM cap.localidad_a
   AND bw.extremo_a IS NOT DISTINCT FROM cap.extremo_a AND bw.localidad_b IS NOT DISTINCT FROM cap.localidad_b
   AND bw.extremo_b IS NOT DISTINCT FROM cap.extremo_b),
