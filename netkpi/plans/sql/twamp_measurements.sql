WITH
-- include: probe_rows
x AS (SELECT 1)
SELECT * FROM probes
