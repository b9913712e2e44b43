WITH t AS (
  SELECT CASE WHEN lower(g.unit_type) = 'pve' AND contains(g.name, 'Rooftop') THEN 'RenewableNonDispatch'
              WHEN lower(g.unit_type) IN ('pve', 'wt') THEN 'RenewableDispatch'
              WHEN lower(g.unit_type) = 'hy' THEN 'HydroDispatch'
              WHEN lower(g.unit_type) = 'ba' THEN 'EnergyReservoirStorage'
              ELSE 'ThermalStandard' END AS kind,
         g.name, g.bus_id, b.area, coalesce(lower(trim(g.available)) = 'true', false) AS available,
         CASE WHEN upper(trim(g.fuel)) IN ('HYDROGEN', 'WASTE_HEAT') THEN 'OTHER' ELSE upper(trim(g.fuel)) END AS fuel,
         g.unit_type AS prime_mover, g.min_mw, g.max_mw, coalesce(g.fuel_price, 0) AS fuel_cost,
         g.vom_price AS vom_cost, coalesce(g.startup_cost, 0) AS start_up, g.fixed_cost,
         CASE WHEN g.curve_mw IS NOT NULL AND g.curve_heat IS NOT NULL AND len(g.curve_mw) = len(g.curve_heat)
              THEN list_transform(generate_series(1, len(g.curve_mw)),
                                  lambda i: {'mw': g.curve_mw[i], 'heat': g.curve_heat[i]}) END AS curve
  FROM gen_units g JOIN grid_buses b ON g.bus_id = b.bus_id)
SELECT kind, name, bus_id, area, available, fuel, prime_mover, min_mw, max_mw, fuel_cost, vom_cost, start_up,
       fixed_cost, curve
FROM (SELECT *, row_number() OVER (PARTITION BY kind, name ORDER BY prime_mover) AS rn FROM t) WHERE rn = 1
