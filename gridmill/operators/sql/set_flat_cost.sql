SELECT name, unit_type,
  CASE WHEN name LIKE '%Purchases%' THEN 2000.0 END AS flat_cost,
  CASE WHEN name LIKE '%Purchases%' THEN 0.0 ELSE vom_price END AS vom_price,
  CASE WHEN name LIKE '%Purchases%' THEN 0.0 ELSE fixed_cost END AS fixed_cost,
  CASE WHEN name LIKE '%Purchases%' THEN 0.0 ELSE startup_cost END AS startup_cost,
  CASE WHEN name LIKE '%Purchases%' THEN false ELSE curve_mw IS NOT NULL AND curve_heat IS NOT NULL END AS has_curve
FROM gen_units
