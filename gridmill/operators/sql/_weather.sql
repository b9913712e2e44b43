, files AS (
  SELECT source_class AS unit_class, profile, weather_year AS file_year, month, day,
         CASE source_class WHEN 'rooftop' THEN (period + 1) // 2 ELSE period END AS hour, period, max(value) AS value
  FROM prof WHERE NOT (month = 2 AND day = 29) GROUP BY ALL),
hourly AS (SELECT unit_class, profile, file_year, month, day, hour, avg(value) AS value FROM files GROUP BY ALL),
by_year AS (
  SELECT h.*, y.weather_year FROM hourly h JOIN range(1998, 2023) y(weather_year)
    ON h.file_year = CASE h.unit_class WHEN 'wind' THEN 2007 + (((y.weather_year - 2007) % 8) + 8) % 8 ELSE y.weather_year END),
classes AS (
  SELECT DISTINCT name AS unit, CASE lower(unit_type) WHEN 'wt' THEN 'wind' ELSE CASE WHEN name LIKE '%Rooftop%' THEN 'rooftop' ELSE 'solar' END END AS unit_class
  FROM gen_units WHERE lower(unit_type) IN ('pve', 'wt')),
tiers AS (
  SELECT unit, c.unit_class, a.profile AS alias,
    CASE WHEN (c.unit_class, unit) IN (SELECT (unit_class, profile) FROM hourly) THEN 'own'
         WHEN (c.unit_class, a.profile) IN (SELECT (unit_class, profile) FROM hourly) THEN 'alias' ELSE 'default' END AS tier
  FROM classes c LEFT JOIN profile_aliases a ON a.unit_name = c.unit),
chosen AS (
  SELECT unit, unit_class, tier,
    CASE tier WHEN 'own' THEN unit WHEN 'alias' THEN alias ELSE
      CASE unit_class WHEN 'solar' THEN 'Generic Solar Default' WHEN 'rooftop' THEN 'Rooftop DPV Default' ELSE 'Generic Wind Default' END END AS profile
  FROM tiers)
