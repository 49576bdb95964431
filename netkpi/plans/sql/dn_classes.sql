WITH s AS (SELECT co_gid, source_db, list_filter(string_split(co_dn, '/')[2:], lambda x: contains(x, '-')) AS segs
           FROM managed_objects WHERE co_dn IS NOT NULL),
e AS (SELECT co_gid, source_db, unnest(segs) AS seg, generate_subscripts(segs, 1) AS pos FROM s)
SELECT co_gid, source_db, split_part(seg, '-', 1) AS class, arg_max(split_part(seg, '-', 2), pos) AS value
FROM e GROUP BY co_gid, source_db, split_part(seg, '-', 1)
