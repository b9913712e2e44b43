, c AS (
  SELECT *, date_diff('hour', TIMESTAMP '2030-01-01', ts)
            - row_number() OVER (PARTITION BY case_id, name ORDER BY ts) AS island
  FROM curt WHERE curtailed > 1e-6)
SELECT case_id, name, min(ts) AS start_ts, max(ts) + INTERVAL 1 HOUR AS end_ts, count(*) AS hours,
       sum(curtailed) AS mwh
FROM c GROUP BY case_id, name, island
