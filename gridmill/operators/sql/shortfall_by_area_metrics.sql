, per_run AS (
  SELECT run_id, weather_year, area, count(*) FILTER (WHERE mw > 0) AS hours,
         count(DISTINCT CASE WHEN mw > 0 THEN CAST(ceil(hour / 24.0) AS INTEGER) END) AS days, sum(mw) AS energy
  FROM rows GROUP BY ALL),
n AS (SELECT weather_year, count(*) AS n_samples FROM valid GROUP BY ALL),
per_year AS (SELECT weather_year, area, sum(hours) AS hours, sum(days) AS days, sum(energy) AS energy
             FROM per_run GROUP BY ALL)
SELECT CAST(p.weather_year AS INTEGER) AS weather_year, p.area, n.n_samples, p.hours / n.n_samples AS lolh,
       p.days / n.n_samples AS lold, p.energy / n.n_samples AS eue
FROM per_year p JOIN n ON n.weather_year = p.weather_year
