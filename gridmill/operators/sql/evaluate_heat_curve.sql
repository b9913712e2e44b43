SELECT name, unit_type, CAST(i AS INTEGER) AS segment, curve_mw[i] AS mw_from, curve_mw[i + 1] AS mw_to,
       CASE WHEN curve_mw[i + 1] <> curve_mw[i] THEN (curve_heat[i + 1] - curve_heat[i]) / (curve_mw[i + 1] - curve_mw[i]) END AS slope,
       curve_heat[i + 1] = curve_heat[i] AS flat, (curve_heat[i] + curve_heat[i + 1]) / 2 AS heat_mid
FROM gen_units, range(1, 64) t(i)
WHERE curve_mw IS NOT NULL AND curve_heat IS NOT NULL AND len(curve_mw) = len(curve_heat)
  AND len(curve_mw) >= 2 AND i < len(curve_mw)
