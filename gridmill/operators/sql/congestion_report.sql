, flows AS (
  SELECT * FROM storage_flow_results WHERE ts >= initial_time AND ts < initial_time + INTERVAL 24 HOUR
    AND quantity = 'FlowActivePowerVariable' AND kind = 'AreaInterchange'
  QUALIFY row_number() OVER (PARTITION BY case_id, stage, name, ts ORDER BY initial_time DESC, written_at DESC, value DESC NULLS LAST) = 1),
hours AS (
  SELECT case_id, stage, 'forward' AS direction, name, value AS flow, abs(rating_up) AS cap FROM flows JOIN grid_lines USING (name) WHERE value IS NOT NULL
  UNION ALL SELECT case_id, stage, 'reverse', name, -value, abs(rating_down) FROM flows JOIN grid_lines USING (name) WHERE value IS NOT NULL
  UNION ALL SELECT case_id, stage, 'import', r.name, value, cap
  FROM realized r JOIN (SELECT name, max(max_mw) AS cap FROM gen_units GROUP BY name) u ON u.name = r.name
  WHERE quantity = 'ActivePowerVariable' AND kind = 'ThermalStandard' AND r.name LIKE '%Purchases%' AND value IS NOT NULL)
SELECT case_id, stage, direction, name, count(*) AS n_hours, count(*) FILTER (WHERE greatest(flow, 0) >= cap) AS limit_hours,
       sum(greatest(flow, 0)) AS energy_mwh, sum(greatest(flow, 0)) / sum(cap) AS use
FROM hours WHERE cap > 0 GROUP BY ALL
