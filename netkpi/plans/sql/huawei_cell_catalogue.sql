WITH
-- include: huawei_catalogue
x AS (SELECT 1)
SELECT object_name, cell, enodeid, site, tech FROM cat15
