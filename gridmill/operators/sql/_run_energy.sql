-- Annual unserved energy of every valid run (0 for runs without rows), for quantile checks.
WITH valid AS (
  SELECT run_id, weather_year FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_year, sample ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM adequacy_runs WHERE status = 'ok') WHERE rn = 1),
runs AS (SELECT run_id, n_hours FROM adequacy_runs),
k AS (
  SELECT s.run_id, s.area, s.hour, max(s.mw) AS mw FROM shortfall_samples s JOIN runs r USING (run_id)
  WHERE s.mw IS NOT NULL AND s.hour BETWEEN 1 AND r.n_hours GROUP BY ALL)
SELECT v.weather_year, coalesce(sum(k.mw), 0) AS e FROM valid v LEFT JOIN k USING (run_id) GROUP BY v.run_id, v.weather_year
