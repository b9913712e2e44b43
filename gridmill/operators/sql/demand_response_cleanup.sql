WITH misfiled AS (
  SELECT DISTINCT g.name FROM gen_units g WHERE g.unit_type = 'BA'
    AND EXISTS (SELECT 1 FROM gen_units o WHERE o.name = g.name AND o.unit_type <> 'BA')),
kept AS (
  SELECT DISTINCT name, unit_type, bus_id, coalesce(lower(trim(available)) = 'true', false) AS available, max_mw,
         CAST(NULL AS DOUBLE) AS flat_cost, false AS added
  FROM gen_units g WHERE NOT (unit_type = 'BA' AND name IN (SELECT name FROM misfiled))),
bus AS (SELECT min(bus_id) AS bus_id FROM gen_units WHERE name = 'Tamarask Valley Market Purchases')
SELECT * FROM kept
UNION ALL
SELECT b.name, 'OT', (SELECT bus_id FROM bus), true, b.max_mw, 3000.0, true
FROM (VALUES ('DR Block 1', 283.0), ('DR Block 2', 4.0), ('DR Block 3', 278.0), ('DR Block 4', 4.0)) b(name, max_mw)
