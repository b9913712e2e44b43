WITH RECURSIVE e AS (
  SELECT from_bus AS a, to_bus AS b FROM grid_lines
  WHERE from_bus IN (SELECT bus_id FROM grid_buses) AND to_bus IN (SELECT bus_id FROM grid_buses)
  UNION SELECT to_bus, from_bus FROM grid_lines
  WHERE from_bus IN (SELECT bus_id FROM grid_buses) AND to_bus IN (SELECT bus_id FROM grid_buses)),
reach(v, r) AS (
  SELECT bus_id, bus_id FROM grid_buses
  UNION SELECT reach.v, e.b FROM reach JOIN e ON e.a = reach.r),
lab AS (SELECT v, min(r) AS island FROM reach GROUP BY v)
SELECT CAST(v AS INTEGER) AS bus_id, CAST(island AS INTEGER) AS island_id,
       count(*) OVER (PARTITION BY island) AS island_size
FROM lab
