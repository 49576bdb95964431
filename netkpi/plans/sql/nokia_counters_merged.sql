WITH
-- include: nokia_merged
x AS (SELECT 1)
SELECT * FROM merged
