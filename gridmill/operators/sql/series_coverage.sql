, py AS (
  SELECT source_class, profile, weather_year, count(DISTINCT (month, day, period)) AS pts, count(*) AS n_rows,
         dayofyear(make_date(weather_year, 12, 31)) * CASE WHEN source_class = 'rooftop' THEN 48 ELSE 24 END AS expected
  FROM prof GROUP BY ALL),
pp AS (
  SELECT source_class, profile, count(*) AS n_years, sum(pts) AS n_points, CAST(sum(expected) AS BIGINT) AS expected_points,
         sum(n_rows) AS n_rows FROM py GROUP BY ALL)
SELECT source_class, profile, n_years, CAST(n_points AS BIGINT) AS n_points, expected_points,
       n_points = expected_points AS complete, CAST(n_rows - n_points AS BIGINT) AS n_repeats,
       n_years = max(n_years) OVER (PARTITION BY source_class) AS same_years_as_class
FROM pp
