, fuels AS (
  SELECT name, CASE WHEN count(DISTINCT f) = 1 THEN max(f) ELSE 'UNKNOWN' END AS fuel FROM (
    SELECT name, CASE WHEN upper(trim(fuel)) IN ('HYDROGEN', 'WASTE_HEAT') THEN 'OTHER'
                      ELSE upper(trim(fuel)) END AS f FROM gen_units) t GROUP BY name),
parts AS (
  SELECT r.case_id, r.ts, coalesce(f.fuel, 'UNKNOWN') AS category, r.value
  FROM realized r LEFT JOIN fuels f ON f.name = r.name WHERE r.quantity = 'ActivePowerVariable'
  UNION ALL
  SELECT case_id, ts, 'BTM', value FROM realized
  WHERE quantity = 'ActivePowerTimeSeriesParameter' AND kind = 'RenewableNonDispatch'
  UNION ALL
  SELECT case_id, ts, 'CURTAILMENT', curtailed FROM curt)
SELECT case_id, ts, category, sum(value) AS mw FROM parts GROUP BY ALL
