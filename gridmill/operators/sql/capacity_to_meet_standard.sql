, peaks AS (
  SELECT weather_year, run_id, ceil(hour / 24) AS day, max(mw) AS peak FROM hourly WHERE mw > 0 GROUP BY ALL),
n AS (SELECT weather_year, count(*) AS n FROM valid GROUP BY ALL),
-- every peak, and no capacity at all, is a candidate; the smallest one that meets the limit is needed
candidates AS (SELECT weather_year, 0.0::DOUBLE AS c FROM n UNION SELECT weather_year, peak FROM peaks),
tried AS (
  SELECT c.weather_year, c.c, any_value(n.n) AS n, count(p.peak) / any_value(n.n) AS lold_after
  FROM candidates c JOIN n USING (weather_year) LEFT JOIN peaks p ON p.weather_year = c.weather_year AND p.peak > c.c GROUP BY 1, 2)
SELECT CAST(weather_year AS INTEGER) AS weather_year, any_value(n) AS n_samples, max(t.lold_after) AS lold,
       min(c) FILTER (WHERE t.lold_after <= 0.1) AS needed_mw,
       max(t.lold_after) FILTER (WHERE t.lold_after <= 0.1) AS lold_after
FROM tried t GROUP BY 1
