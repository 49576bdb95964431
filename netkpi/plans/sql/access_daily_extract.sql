WITH
-- include: access_detail
x AS (SELECT 1)
SELECT site, cell, tech, period AS period_start_time, vol, ccusers, thrput, user_thrput, total FROM l10
UNION ALL SELECT site, NULL, tech, period, vol, ccusers, thrput, user_thrput, total FROM l1112
UNION ALL SELECT NULL, NULL, tech, period, vol, ccusers, thrput, user_thrput, total FROM l1314
