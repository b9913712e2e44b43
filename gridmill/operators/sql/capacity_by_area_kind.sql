WITH r AS (
  SELECT coalesce(b.area, 'UNASSIGNED') AS area,
         CASE lower(u.unit_type) WHEN 'pve' THEN 'solar' WHEN 'wt' THEN 'wind' WHEN 'hy' THEN 'hydro'
              WHEN 'ba' THEN 'storage' ELSE 'thermal' END AS unit_class, u.max_mw
  FROM gen_units u LEFT JOIN grid_buses b ON b.bus_id = u.bus_id
  WHERE coalesce(lower(trim(u.available)) = 'true', false))
SELECT area, unit_class, count(*) AS n_units, sum(max_mw) AS mw FROM r GROUP BY ALL
UNION ALL
SELECT 'ALL', unit_class, count(*), sum(max_mw) FROM r GROUP BY ALL
