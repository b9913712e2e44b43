, valid AS (
  SELECT run_id, weather_year FROM adequacy_runs WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY weather_year, sample ORDER BY finished_at DESC, run_id DESC) = 1),
ld AS (
  SELECT member + 1997 AS weather_year, load_name, bus_id, date_diff('hour', TIMESTAMP '2030-01-01', make_timestamp(2030, month, day, period - 1, 0, 0)) + 1 AS hour,
         max(mw) AS mw FROM area_load WHERE NOT (month = 2 AND day = 29) GROUP BY ALL),
al AS (SELECT weather_year, area, hour, sum(mw) AS mw FROM ld JOIN grid_buses USING (bus_id) WHERE area IS NOT NULL GROUP BY ALL),
ends AS (
  SELECT t.area, abs(rating_up) AS mw FROM grid_lines JOIN grid_buses f ON f.bus_id = from_bus JOIN grid_buses t ON t.bus_id = to_bus WHERE f.area <> t.area
  UNION ALL
  SELECT f.area, abs(rating_down) FROM grid_lines JOIN grid_buses f ON f.bus_id = from_bus JOIN grid_buses t ON t.bus_id = to_bus WHERE f.area <> t.area),
areas AS (
  SELECT area, coalesce((SELECT sum(max_mw) FROM fleet f WHERE f.area = b.area), 0) AS installed,
         coalesce((SELECT sum(mw) FROM ends e WHERE e.area = b.area), 0) AS imports
  FROM (SELECT DISTINCT area FROM grid_buses WHERE area IS NOT NULL) b),
dense AS (
  SELECT v.run_id, v.weather_year, h.hour, a.area, coalesce(al.mw, 0) - (a.installed - coalesce(o.out_mw, 0)) AS missing, a.imports
  FROM valid v CROSS JOIN range(1, 8761) h(hour) CROSS JOIN areas a
  LEFT JOIN al ON al.weather_year = v.weather_year AND al.hour = h.hour AND al.area = a.area
  LEFT JOIN outmw o ON o.run_id = v.run_id AND o.hour = h.hour AND o.area = a.area),
s AS (
  SELECT run_id, weather_year, hour, sum(greatest(missing, 0)) AS isolated, sum(greatest(missing - imports, 0)) AS imports,
         greatest(sum(missing), 0) AS pooled FROM dense GROUP BY ALL),
long AS (UNPIVOT s ON isolated, imports, pooled INTO NAME mode VALUE mw),
per AS (
  SELECT weather_year, mode, sum(mw) AS mwh, count(*) FILTER (WHERE mw > 0) AS hours FROM long GROUP BY ALL)
, n AS (SELECT weather_year, count(*) AS n FROM valid GROUP BY ALL)
SELECT y.weather_year, m.mode, coalesce(n.n, 0) AS n_runs, mwh / n.n AS eue, hours / n.n AS lolh
FROM (SELECT DISTINCT CAST(weather_year AS INTEGER) AS weather_year FROM al) y
CROSS JOIN (VALUES ('isolated'), ('imports'), ('pooled')) m(mode)
LEFT JOIN n ON n.weather_year = y.weather_year
LEFT JOIN per p ON p.weather_year = y.weather_year AND p.mode = m.mode
