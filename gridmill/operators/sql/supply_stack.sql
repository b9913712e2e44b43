SELECT name, unit_type, 'generator' AS source, max(max_mw) AS mw FROM gen_units GROUP BY ALL
UNION ALL
SELECT device_name, 'BA', 'storage', max(output_limit_max) FROM storage_devices GROUP BY ALL
