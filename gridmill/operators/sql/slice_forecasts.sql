WITH w AS (
  SELECT case_id, stage, quantity, kind, name, initial_time, count(DISTINCT ts) AS n_steps,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM dispatch_results WHERE initial_time >= TIMESTAMP '2030-03-01 00:00:00' GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY case_id, stage, quantity, kind, name
                                         ORDER BY initial_time) AS INTEGER) AS window_rank FROM w)
SELECT case_id, stage, quantity, kind, name, initial_time, window_rank, n_steps, first_ts, last_ts
FROM r WHERE window_rank <= 7
