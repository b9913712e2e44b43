, units AS (
  SELECT name, arg_min({'fp': fuel_price, 'vom': vom_price, 'fixed': fixed_cost, 'su': startup_cost,
                        'xs': curve_mw, 'hs': curve_heat}, unit_type) AS u
  FROM gen_units WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba') GROUP BY name),
p AS (
  SELECT case_id, name, ts, greatest(value, 0) AS mw,
         lag(greatest(value, 0)) OVER (PARTITION BY case_id, name ORDER BY ts) AS prev_mw
  FROM realized
  WHERE quantity = 'ActivePowerVariable' AND kind = 'ThermalStandard' AND value IS NOT NULL),
seg AS (
  SELECT p.*, u.u,
         (SELECT min(i) FROM range(1, len(u.u.xs)) t(i)
          WHERE u.u.xs[i] <= p.mw AND p.mw <= u.u.xs[i + 1]) AS i
  FROM p LEFT JOIN units u ON u.name = p.name),
h AS (
  SELECT *,
    CASE WHEN mw = 0 THEN 0.0
         WHEN u.xs IS NULL OR u.hs IS NULL OR len(u.xs) <> len(u.hs) THEN NULL
         WHEN i IS NULL THEN CASE WHEN len(u.xs) = 1 AND u.xs[1] = mw THEN u.hs[1] END
         WHEN u.xs[i + 1] = u.xs[i] THEN u.hs[i]
         ELSE u.hs[i] + (mw - u.xs[i]) * (u.hs[i + 1] - u.hs[i]) / (u.xs[i + 1] - u.xs[i]) END AS heat,
    coalesce(mw > 0 AND prev_mw = 0, false) AS start
  FROM seg),
c AS (
  SELECT *, heat * coalesce(u.fp, 0) + coalesce(u.vom, 0) * mw
            + CASE WHEN mw > 0 THEN u.fixed ELSE 0 END
            + CASE WHEN start THEN coalesce(u.su, 0) ELSE 0 END AS cost
  FROM h)
SELECT case_id, name, sum(mw) AS mwh, count(*) FILTER (WHERE start) AS starts, sum(cost) AS cost,
       count(*) FILTER (WHERE cost IS NULL) AS null_hours
FROM c GROUP BY ALL
