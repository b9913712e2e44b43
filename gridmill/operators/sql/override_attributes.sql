WITH d AS (
  SELECT device_name, max(storage_capacity_mwh) AS energy_mwh, max(output_limit_max) AS out_max
  FROM storage_devices GROUP BY device_name)
SELECT device_name, energy_mwh, 0.33 AS initial_soc, 0.33 * energy_mwh AS initial_energy_mwh,
       CASE WHEN regexp_matches(device_name, '[0-4]$') THEN out_max * 0.5 ELSE out_max END AS discharge_max_mw,
       regexp_matches(device_name, '[0-4]$') AS overridden
FROM d
