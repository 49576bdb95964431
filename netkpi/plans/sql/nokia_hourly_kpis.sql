WITH
-- include: nokia_kpis
x AS (SELECT 1)
SELECT * FROM nokia_kpis
