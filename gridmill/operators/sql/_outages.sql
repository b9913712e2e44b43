-- Shared prefix: unit rows by area and the hours each unit is out in each ok run.
WITH fleet AS (
  SELECT u.name, b.area, u.max_mw FROM gen_units u JOIN grid_buses b ON b.bus_id = u.bus_id
  WHERE coalesce(lower(trim(u.available)) = 'true', false) AND b.area IS NOT NULL),
installed AS (SELECT area, sum(max_mw) AS installed_mw FROM fleet GROUP BY ALL),
oh AS (
  SELECT DISTINCT o.run_id, o.unit_name, CAST(h AS INTEGER) AS hour
  FROM outage_events o JOIN adequacy_runs r ON r.run_id = o.run_id AND r.status = 'ok',
       range(1, 8761) t(h)
  WHERE TIMESTAMP '2030-01-01' + to_hours(h - 1) >= o.start_ts AND TIMESTAMP '2030-01-01' + to_hours(h - 1) < o.end_ts),
outmw AS (
  SELECT oh.run_id, f.area, oh.hour, sum(f.max_mw) AS out_mw
  FROM oh JOIN fleet f ON f.name = oh.unit_name GROUP BY ALL)
