SELECT name, unit_type,
  CASE WHEN name LIKE '% ST %' AND coalesce(upper(trim(fuel)) <> 'GEOTHERMAL', true) THEN 'GEOTHERMAL'
       ELSE upper(trim(fuel)) END AS fuel_out,
  CASE WHEN name LIKE '% ST %' AND coalesce(upper(trim(fuel)) <> 'GEOTHERMAL', true) THEN 0.0
       ELSE fuel_price END AS fuel_price_out,
  name LIKE '% ST %' AND coalesce(upper(trim(fuel)) <> 'GEOTHERMAL', true) AS changed
FROM gen_units
