, v AS (
  SELECT profile, weather_year, make_timestamp(2030, month, day, period - 1, 0, 0) AS ts, max(value) AS value
  FROM prof WHERE source_class = 'solar' AND NOT (month = 2 AND day = 29) GROUP BY ALL)
SELECT m.unit, m.profile, v.weather_year, v.ts, v.value FROM solar_map m JOIN v USING (profile)
