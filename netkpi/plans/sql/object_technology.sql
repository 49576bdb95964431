WITH
-- include: managed_objects
x AS (SELECT 1)
SELECT co_gid, source_db, tech FROM mot WHERE tech IS NOT NULL
