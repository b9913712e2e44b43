WITH s AS (
  SELECT name, unit_type, i, curve_mw[i] AS mw_from, curve_mw[i + 1] AS mw_to,
         (curve_heat[i + 1] - curve_heat[i]) / (curve_mw[i + 1] - curve_mw[i]) * fuel_price + coalesce(vom_price, 0) AS price
  FROM gen_units, range(1, 64) t(i)
  WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba') AND fuel_price IS NOT NULL AND curve_mw IS NOT NULL
    AND curve_heat IS NOT NULL AND len(curve_mw) = len(curve_heat) AND len(curve_mw) >= 2 AND i < len(curve_mw)
    AND curve_mw[i + 1] <> curve_mw[i])
SELECT name, unit_type, CAST(row_number() OVER (PARTITION BY name, unit_type ORDER BY i) AS INTEGER) AS offer_rank,
       mw_from, mw_to, price
FROM s
