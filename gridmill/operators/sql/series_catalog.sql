, i AS (
  SELECT DISTINCT source_file, profile, CASE WHEN source_class = 'rooftop' THEN 30 ELSE 60 END AS step_minutes,
         make_timestamp(weather_year, month, day, 0, 0, 0)
           + to_minutes(CAST((period - 1) * CASE WHEN source_class = 'rooftop' THEN 30 ELSE 60 END AS BIGINT)) AS instant
  FROM prof)
SELECT source_file, profile, min(instant) AS first_ts, max(instant) AS last_ts, count(*) AS n_points,
       CAST(step_minutes AS INTEGER) AS step_minutes,
       CAST(floor(date_diff('minute', min(instant), max(instant)) / step_minutes) + 1 - count(*) AS BIGINT) AS n_missing
FROM i GROUP BY source_file, profile, step_minutes
