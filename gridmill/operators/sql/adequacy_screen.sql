, ld AS (
  SELECT l.member + 1997 AS weather_year, b.area,
         CAST(date_diff('hour', TIMESTAMP '2030-01-01', make_timestamp(2030, l.month, l.day, l.period - 1, 0, 0)) + 1 AS INTEGER) AS hour,
         sum(l.mw) AS load_mw
  FROM (SELECT load_name, bus_id, member, month, day, period, max(mw) AS mw FROM area_load
        WHERE NOT (month = 2 AND day = 29) GROUP BY ALL) l
  JOIN grid_buses b ON b.bus_id = l.bus_id WHERE b.area IS NOT NULL GROUP BY ALL HAVING sum(l.mw) IS NOT NULL),
dense AS (
  SELECT r.run_id, ld.area, ld.hour, ld.load_mw,
         coalesce(i.installed_mw, 0) - coalesce(o.out_mw, 0) AS capacity_mw
  FROM ld JOIN adequacy_runs r ON r.weather_year = ld.weather_year AND r.status = 'ok'
  LEFT JOIN installed i ON i.area = ld.area
  LEFT JOIN outmw o ON o.run_id = r.run_id AND o.area = ld.area AND o.hour = ld.hour)
SELECT run_id, area, hour, load_mw, capacity_mw, load_mw - capacity_mw AS shortfall_mw
FROM dense WHERE load_mw > capacity_mw
