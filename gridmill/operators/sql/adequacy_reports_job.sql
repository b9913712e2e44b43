WITH valid AS (
  SELECT run_id, weather_year, n_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_year, sample ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM adequacy_runs WHERE status = 'ok') WHERE rn = 1),
areas AS (SELECT DISTINCT area FROM grid_buses WHERE area IS NOT NULL),
rows AS (
  SELECT v.run_id, v.weather_year, s.area, s.hour, max(s.mw) AS mw
  FROM shortfall_samples s JOIN valid v ON s.run_id = v.run_id
  WHERE s.mw IS NOT NULL AND s.mw >= 0 AND s.hour BETWEEN 1 AND v.n_hours AND s.area IN (SELECT area FROM areas)
  GROUP BY ALL),
energy AS (
  SELECT v.run_id, v.weather_year, coalesce(sum(r.mw), 0) AS e
  FROM valid v LEFT JOIN rows r ON r.run_id = v.run_id GROUP BY ALL),
summary AS (
  SELECT weather_year, count(*) AS n_samples, avg(e) AS eue, stddev_samp(e) / sqrt(count(*)) AS std_error,
         sum(e) / count(*) AS daily_total_mwh
  FROM energy GROUP BY weather_year),
input AS (
  SELECT r.weather_year, count(*) AS n FROM shortfall_samples s JOIN adequacy_runs r ON s.run_id = r.run_id
  GROUP BY ALL),
kept AS (SELECT weather_year, count(*) AS n FROM rows GROUP BY ALL)
SELECT CAST(s.weather_year AS INTEGER) AS weather_year, s.n_samples, s.eue, s.std_error, s.daily_total_mwh,
       abs(s.daily_total_mwh - s.eue) <= 1e-6 * greatest(1, s.eue) AS consistent,
       CAST(coalesce(i.n, 0) - coalesce(k.n, 0) AS BIGINT) AS n_quarantined
FROM summary s LEFT JOIN input i ON i.weather_year = s.weather_year LEFT JOIN kept k ON k.weather_year = s.weather_year
