SELECT case_id, stage, quantity, kind, name, initial_time, ts, value, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id, stage, quantity, kind, name, initial_time, ts
                               ORDER BY written_at DESC, value DESC NULLS LAST) AS rn
  FROM dispatch_results) t
WHERE rn = 1
