, valid AS (
  SELECT * FROM adequacy_runs WHERE status = 'ok' QUALIFY row_number() OVER (PARTITION BY weather_year, sample ORDER BY finished_at DESC, run_id DESC) = 1),
short AS (
  SELECT v.weather_year, s.run_id, s.area, s.hour, max(s.mw) AS mw FROM shortfall_samples s JOIN valid v USING (run_id)
  WHERE s.mw IS NOT NULL AND s.hour BETWEEN 1 AND v.n_hours GROUP BY ALL),
w AS (SELECT weather_year, TIMESTAMP '2030-01-01' + to_hours(hour - 1) AS ts, sum(mw) AS w FROM short GROUP BY ALL)
SELECT unit_class, profile, CAST(b.weather_year AS INTEGER) AS weather_year, avg(value) AS capacity_factor,
       count(*) FILTER (WHERE w > 0) AS short_hours, sum(value * w) FILTER (WHERE w > 0) / sum(w) FILTER (WHERE w > 0) AS short_factor
FROM by_year b LEFT JOIN w ON w.weather_year = b.weather_year AND w.ts = make_timestamp(2030, month, day, hour - 1, 0, 0)
WHERE value IS NOT NULL AND b.weather_year IN (SELECT weather_year FROM valid) GROUP BY ALL
