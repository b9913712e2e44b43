SELECT DISTINCT name, unit_type, fuel_price IS NULL AS missing_price,
       curve_mw IS NULL OR curve_heat IS NULL AS missing_curve
FROM gen_units
WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba')
  AND (fuel_price IS NULL OR curve_mw IS NULL OR curve_heat IS NULL)
