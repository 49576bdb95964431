WITH both_ AS (
  SELECT devif, devname, ifname, ifalias, CASE WHEN snapshot_date = DATE '2026-04-05' THEN 'NEW' ELSE 'DELETE' END AS status,
         lower(regexp_replace(ifalias, '[^A-Za-z0-9]', '', 'g')) AS "check"
  FROM interface_snapshot WHERE snapshot_date IN (DATE '2026-04-05', DATE '2026-04-02')),
c AS (SELECT *, count(*) OVER (PARTITION BY devif, "check") AS n FROM both_)
SELECT devif, devname, ifname, ifalias, status, "check" FROM c WHERE n = 1
