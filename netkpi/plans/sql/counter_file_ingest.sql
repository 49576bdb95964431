WITH f AS (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS file_name FROM file_listing),
m AS (SELECT path, file_name,
             regexp_extract(file_name, '^HOST(\d+)_pmresult_(\d+)_(\d+)_(\d{12})_(\d{12})\.csv\.gz$', ['h', 'f', 'm', 's', 'e']) AS g
      FROM f WHERE regexp_matches(file_name, '^HOST\d+_pmresult_\d+_\d+_\d{12}_\d{12}\.csv\.gz$')),
c AS (SELECT path, file_name, TRY_CAST(g.f AS BIGINT) AS family, TRY_CAST(g.m AS INTEGER) AS minutes,
             CAST(try_strptime(g.s, '%Y%m%d%H%M') AS TIMESTAMP) AS start_time
      FROM m WHERE try_strptime(g.s, '%Y%m%d%H%M') IS NOT NULL AND try_strptime(g.e, '%Y%m%d%H%M') IS NOT NULL)
SELECT path, file_name, start_time FROM c
WHERE minutes = 15 AND family IN (SELECT table_id FROM counter_dictionary)
  AND file_name NOT IN (SELECT file_name FROM ingest_ledger
                        WHERE ingested_at >= TIMESTAMPTZ '2026-04-06 00:00:00+00' - INTERVAL 3 DAY
                          AND ingested_at <= TIMESTAMPTZ '2026-04-06 00:00:00+00')
