, short AS (
  SELECT *, hour - row_number() OVER (PARTITION BY run_id ORDER BY hour) AS island
  FROM hourly WHERE mw > 0)
SELECT weather_year, sample, min(hour) AS start_hour, max(hour) AS end_hour,
       CAST(count(*) AS INTEGER) AS hours, sum(mw) AS mwh, max(mw) AS peak_mw
FROM short GROUP BY run_id, weather_year, sample, island
