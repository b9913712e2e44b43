, years AS (SELECT DISTINCT member + 1997 AS weather_year FROM area_load),
fleet AS (
  SELECT CASE lower(unit_type) WHEN 'pve' THEN CASE WHEN name LIKE '%Rooftop%' THEN 'rooftop' ELSE 'solar' END
              WHEN 'wt' THEN 'wind' WHEN 'hy' THEN 'hydro' ELSE 'thermal' END AS kind, name AS component, max(max_mw) AS cap
  FROM gen_units WHERE lower(trim(available)) = 'true' AND lower(unit_type) <> 'ba' GROUP BY ALL),
l AS (SELECT load_name, weather_year, ts, max(mw) AS mw FROM loads GROUP BY ALL)
SELECT CAST(y.weather_year AS INTEGER) AS weather_year, 'load' AS kind, c.load_name AS component, count(mw) AS n_hours, coalesce(sum(mw), 0) AS energy_mwh, max(mw) AS peak_mw
FROM years y CROSS JOIN (SELECT DISTINCT load_name FROM area_load) c LEFT JOIN l ON l.load_name = c.load_name AND l.weather_year = y.weather_year GROUP BY ALL
UNION ALL
SELECT CAST(weather_year AS INTEGER), kind, component, 8760, cap * 8760, cap FROM years CROSS JOIN fleet WHERE kind IN ('hydro', 'thermal')
UNION ALL
SELECT CAST(y.weather_year AS INTEGER), f.kind, f.component, count(b.value), coalesce(sum(b.value * f.cap), 0), max(b.value * f.cap)
FROM years y CROSS JOIN fleet f JOIN chosen c ON c.unit = f.component AND c.unit_class = f.kind
LEFT JOIN by_year b ON b.unit_class = f.kind AND b.profile = c.profile AND b.weather_year = y.weather_year
WHERE f.kind NOT IN ('hydro', 'thermal') GROUP BY ALL
