-- Shared prefix: realised dispatch rows (first 24 hours of each window),
-- latest arrival per key, later window winning where windows overlap.
WITH realized AS (
  SELECT case_id, stage, quantity, kind, name, ts, value FROM (
    SELECT *, row_number() OVER (PARTITION BY case_id, stage, quantity, kind, name, ts
                                 ORDER BY initial_time DESC, written_at DESC, value DESC NULLS LAST) AS rn
    FROM dispatch_results
    WHERE ts >= initial_time AND ts < initial_time + INTERVAL 24 HOUR) t
  WHERE rn = 1),
curt AS (
  SELECT case_id, name, ts, available, dispatched, greatest(available - dispatched, 0) AS curtailed FROM (
    SELECT case_id, name, ts,
           max(value) FILTER (WHERE quantity = 'ActivePowerTimeSeriesParameter') AS available,
           max(value) FILTER (WHERE quantity = 'ActivePowerVariable') AS dispatched
    FROM realized WHERE kind = 'RenewableDispatch' GROUP BY ALL) t
  WHERE available IS NOT NULL AND dispatched IS NOT NULL)
