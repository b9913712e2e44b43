, pk AS (
  SELECT profile, max(value) AS peak,
         CAST(arg_min(weather_year, (-value, weather_year)) AS INTEGER) AS peak_year
  FROM prof WHERE source_class = 'solar' AND value IS NOT NULL GROUP BY ALL)
SELECT m.unit, m.profile, pk.peak, pk.peak_year, greatest(1.0, pk.peak) AS rating_factor
FROM solar_map m JOIN pk USING (profile)
