SELECT name, max_mw AS active_power_limits_max, max_mw AS rating, min_mw AS active_power_limits_min,
       unit_type AS prime_mover_type, fuel, vom_price AS variable_cost, startup_cost, fuel_price AS fuel_cost,
       bus_id, CAST(NULL AS DOUBLE) AS base_power
FROM gen_units
