SELECT device_name,
  CASE WHEN min(bus_id) = max(bus_id) AND count(bus_id) = count(*) THEN max(bus_id)
       ELSE coalesce(max(bus_id) FILTER (WHERE name LIKE '%\_head' ESCAPE '\'), max(bus_id)) END AS bus_id,
  bool_or(coalesce(lower(trim(available)) = 'true', false)) AS available,
  CASE WHEN min(input_efficiency) = max(input_efficiency) AND count(input_efficiency) = count(*) THEN max(input_efficiency)
       ELSE coalesce(max(input_efficiency) FILTER (WHERE name LIKE '%\_head' ESCAPE '\'), max(input_efficiency)) END AS input_efficiency,
  CASE WHEN min(output_efficiency) = max(output_efficiency) AND count(output_efficiency) = count(*) THEN max(output_efficiency)
       ELSE coalesce(max(output_efficiency) FILTER (WHERE name LIKE '%\_head' ESCAPE '\'), max(output_efficiency)) END AS output_efficiency,
  max(storage_capacity_mwh) AS energy_mwh, max(input_limit_max) AS charge_max_mw,
  max(output_limit_max) AS discharge_max_mw, count(*) AS n_rows
FROM storage_devices GROUP BY device_name
