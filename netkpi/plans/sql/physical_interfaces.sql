SELECT devif, operador, split_part(devname, '.', 1) AS devname, ifname, ifalias
FROM interface_snapshot
WHERE snapshot_date = DATE '2026-04-05' AND ifadmin = 1 AND ifoper = 1 AND ifalias IS NOT NULL AND length(ifalias) > 20
  AND regexp_matches(lower(ifalias), '^(#(ssip|isp|acceso|ntwk|mpls|tv|iptv)|.*(bbolt_|cache|pe\d|ink_[a-z]+_\d))')
  AND NOT regexp_matches(ifname, '\.\d+$')
