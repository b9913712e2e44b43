, cap AS (SELECT name AS unit, max(max_mw) AS max_mw FROM gen_units GROUP BY name),
pv AS (
  SELECT profile, make_timestamp(2030, month, day, period - 1, 0, 0) AS ts, max(value) AS value, source_class,
         weather_year
  FROM prof WHERE NOT (month = 2 AND day = 29) GROUP BY ALL)
SELECT 'load' AS kind, load_name AS component, ts, mw FROM (
  SELECT load_name, ts, max(mw) AS mw FROM loads WHERE weather_year = 2010 GROUP BY ALL)
UNION ALL
SELECT 'solar', m.unit, pv.ts, pv.value * cap.max_mw FROM solar_map m JOIN pv ON pv.profile = m.profile
  AND pv.source_class = 'solar' AND pv.weather_year = 2010 JOIN cap ON cap.unit = m.unit
UNION ALL
SELECT 'wind', m.unit, pv.ts, pv.value * cap.max_mw FROM wind_map m JOIN pv ON pv.profile = m.profile
  AND pv.source_class = 'wind' AND pv.weather_year = 2010 JOIN cap ON cap.unit = m.unit
