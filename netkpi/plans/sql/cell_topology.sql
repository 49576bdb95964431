WITH
-- include: managed_objects
x AS (SELECT 1)
SELECT co_gid, site, co_name, tech FROM cells
