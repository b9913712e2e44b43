WITH rules(kind, rf, rp) AS (VALUES
  ('HydroDispatch', 'HYDRO', NULL),
  ('HydroDispatch', NULL, 'HY'),
  ('HydroPumpedStorage', 'HYDRO', 'PS'),
  ('HydroPumpedStorage', NULL, 'PS'),
  ('RenewableDispatch', 'SOLAR', 'PV'),
  ('RenewableDispatch', 'SOLAR', 'UN'),
  ('RenewableDispatch', 'WIND', 'WIND'),
  ('RenewableDispatch', 'WIND', NULL),
  ('RenewableDispatch', 'SOLAR', NULL),
  ('RenewableDispatch', NULL, 'WT'),
  ('RenewableDispatch', NULL, 'WS'),
  ('RenewableDispatch', NULL, 'PV'),
  ('RenewableDispatch', NULL, 'CP'),
  ('RenewableDispatch', NULL, 'HA'),
  ('RenewableNonDispatch', 'SOLAR', 'RTPV'),
  ('RenewableNonDispatch', 'SOLAR', 'OT'),
  ('RenewableNonDispatch', NULL, 'RTPV'),
  ('ThermalStandard', 'OIL', 'IC'),
  ('ThermalStandard', 'DISTILLATE_FUEL_OIL', NULL),
  ('ThermalStandard', 'COAL', NULL),
  ('ThermalStandard', 'NG', NULL),
  ('ThermalStandard', 'GAS', NULL),
  ('ThermalStandard', 'OTHER_GAS', NULL),
  ('ThermalStandard', 'NATURAL_GAS', NULL),
  ('ThermalStandard', 'NUCLEAR', NULL),
  ('ThermalStandard', 'NUC', NULL),
  ('ThermalStandard', 'SYNC_COND', 'SYNC_COND'),
  ('ThermalStandard', 'OTHER', 'OT'),
  ('ThermalStandard', 'AG_BIPRODUCT', NULL),
  ('ThermalStandard', 'GEOTHERMAL', NULL),
  ('ThermalStandard', 'STORAGE', 'CE'),
  ('ThermalStandard', 'MUNICIPAL_WASTE', NULL),
  ('ThermalStandard', 'WOOD_WASTE', 'OT'),
  ('ThermalStandard', 'WOOD_WASTE', 'GT'),
  ('ThermalStandard', NULL, 'OT'),
  ('ThermalStandard', NULL, 'ST'),
  ('ThermalStandard', NULL, 'GT'),
  ('ThermalStandard', NULL, 'CA'),
  ('ThermalStandard', NULL, 'CT'),
  ('ThermalStandard', NULL, 'CC'),
  ('EnergyReservoirStorage', 'STORAGE', NULL),
  ('EnergyReservoirStorage', NULL, 'BA')),
u AS (SELECT name, unit_type, fuel, upper(trim(fuel)) AS rf, upper(trim(unit_type)) AS rp FROM gen_units)
SELECT u.name, u.unit_type, u.fuel, coalesce(b.kind, p.kind, f.kind) AS kind,
       CASE WHEN b.kind IS NOT NULL THEN 'fuel_and_prime_mover' WHEN p.kind IS NOT NULL THEN 'prime_mover'
            WHEN f.kind IS NOT NULL THEN 'fuel' ELSE 'unmatched' END AS tier
FROM u
LEFT JOIN (SELECT rf, rp, any_value(kind) AS kind FROM rules WHERE rf IS NOT NULL AND rp IS NOT NULL GROUP BY ALL) b
  ON b.rf = u.rf AND b.rp = u.rp
LEFT JOIN (SELECT rp, any_value(kind) AS kind FROM rules WHERE rf IS NULL GROUP BY ALL) p ON p.rp = u.rp
LEFT JOIN (SELECT rf, any_value(kind) AS kind FROM rules WHERE rp IS NULL GROUP BY ALL) f ON f.rf = u.rf
