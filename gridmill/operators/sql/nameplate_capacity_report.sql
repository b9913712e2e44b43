SELECT name AS resource, 'generator' AS resource_type, sum(max_mw) AS mw_capacity
FROM gen_units WHERE coalesce(lower(trim(available)) = 'true', false) GROUP BY name
UNION ALL
SELECT device_name, 'storage', max(output_limit_max) FROM storage_devices GROUP BY device_name
HAVING bool_or(coalesce(lower(trim(available)) = 'true', false))
