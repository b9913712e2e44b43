SELECT unit, c.unit_class, CAST(weather_year AS INTEGER) AS weather_year, profile, tier, count(value) AS n_hours, avg(value) AS capacity_factor, max(value) AS peak
FROM chosen c JOIN by_year USING (unit_class, profile) GROUP BY ALL
