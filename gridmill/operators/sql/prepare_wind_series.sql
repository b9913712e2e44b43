, v AS (
  SELECT profile, weather_year AS donor_year, make_timestamp(2030, month, day, period - 1, 0, 0) AS ts,
         max(value) AS value
  FROM prof WHERE source_class = 'wind' AND NOT (month = 2 AND day = 29) GROUP BY ALL),
y AS (SELECT CAST(y AS INTEGER) AS weather_year, CAST(2007 + ((y - 2007) % 8 + 8) % 8 AS INTEGER) AS donor_year
      FROM range(1998, 2023) t(y))
SELECT m.unit, m.profile, y.weather_year, y.donor_year, v.ts, v.value
FROM wind_map m JOIN v USING (profile) JOIN y USING (donor_year)
