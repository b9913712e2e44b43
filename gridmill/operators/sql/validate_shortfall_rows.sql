WITH valid AS (
  SELECT run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_year, sample
                                 ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM adequacy_runs WHERE status = 'ok') t WHERE rn = 1),
keys AS (
  SELECT run_id, area, hour, count(*) AS n_copies, count(mw) < count(*) AS has_null,
         min(mw) < 0 AS has_negative
  FROM shortfall_samples GROUP BY ALL),
areas AS (SELECT DISTINCT area FROM grid_buses WHERE area IS NOT NULL),
tagged AS (
  SELECT k.run_id, k.area, k.hour, k.n_copies,
    CASE WHEN r.run_id IS NULL THEN 'unknown_run'
         WHEN r.status <> 'ok' THEN 'failed_run'
         WHEN v.run_id IS NULL THEN 'superseded_run'
         WHEN k.hour < 1 OR k.hour > r.n_hours THEN 'hour_out_of_range'
         WHEN a.area IS NULL THEN 'unknown_area'
         WHEN k.has_null THEN 'null_mw'
         WHEN coalesce(k.has_negative, false) THEN 'negative_mw'
         WHEN k.n_copies > 1 THEN 'duplicate' END AS reason
  FROM keys k LEFT JOIN adequacy_runs r ON r.run_id = k.run_id
  LEFT JOIN valid v ON v.run_id = k.run_id
  LEFT JOIN areas a ON a.area = k.area)
SELECT run_id, area, hour, reason, n_copies FROM tagged WHERE reason IS NOT NULL
