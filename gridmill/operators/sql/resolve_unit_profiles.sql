, m AS (
  SELECT unit, 'solar' AS unit_class, profile, 'Generic Solar Default' AS dflt FROM solar_map
  UNION ALL SELECT unit, 'rooftop', profile, 'Rooftop DPV Default' FROM rooftop_map
  UNION ALL SELECT unit, 'wind', profile, 'Generic Wind Default' FROM wind_map)
SELECT unit, unit_class, profile, CASE WHEN profile = unit THEN 'own' ELSE 'default' END AS tier,
       EXISTS (SELECT 1 FROM prof WHERE source_class = m.unit_class AND prof.profile = m.dflt) AS default_present,
       (SELECT count(DISTINCT weather_year) FROM prof WHERE source_class = m.unit_class AND prof.profile = m.profile)
         AS n_years
FROM m
