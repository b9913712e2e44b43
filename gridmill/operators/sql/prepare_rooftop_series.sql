, p AS (
  SELECT profile, weather_year, month, day, period, max(value) AS value
  FROM prof WHERE source_class = 'rooftop' AND NOT (month = 2 AND day = 29) GROUP BY ALL),
v AS (
  SELECT profile, weather_year, make_timestamp(2030, month, day, CAST(ceil(period / 2.0) AS INTEGER) - 1, 0, 0) AS ts,
         avg(value) AS value
  FROM p GROUP BY profile, weather_year, month, day, ceil(period / 2.0))
SELECT m.unit, m.profile, v.weather_year, v.ts, v.value FROM rooftop_map m JOIN v USING (profile)
