WITH
-- include: access_detail
x AS (SELECT 1)
SELECT * FROM l10
