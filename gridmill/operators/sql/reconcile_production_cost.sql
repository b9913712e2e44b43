, u AS (
  SELECT name, g, c.heat_rate_a0 AS a0, c.heat_rate_a1 AS a1, c.heat_rate_a2 AS a2
  FROM (SELECT name, arg_min({'fp': fuel_price, 'vom': vom_price, 'fixed': fixed_cost, 'su': startup_cost, 'xs': curve_mw, 'hs': curve_heat}, unit_type) AS g
        FROM gen_units WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba') GROUP BY name)
  LEFT JOIN heat_rate_coefficients c USING (name)),
hours AS (
  SELECT case_id, stage, name, ts, greatest(max(value) FILTER (WHERE quantity = 'ActivePowerVariable'), 0) AS mw,
         max(value) FILTER (WHERE quantity = 'ActivePowerVariable') AS raw, max(value) FILTER (WHERE quantity = 'ProductionCostExpression') AS reported
  FROM realized WHERE kind = 'ThermalStandard' GROUP BY ALL),
p AS (SELECT *, lag(mw) OVER (PARTITION BY case_id, stage, name ORDER BY ts) AS prev FROM hours WHERE raw IS NOT NULL),
seg AS (
  SELECT p.*, u.*, u.name IS NOT NULL AS known,
         (SELECT min(i) FROM range(1, len(u.g.xs)) t(i) WHERE u.g.xs[i] <= p.mw AND p.mw <= u.g.xs[i + 1]) AS i
  FROM p LEFT JOIN u ON u.name = p.name),
h AS (
  SELECT *, CASE WHEN mw = 0 THEN 0 WHEN g.xs IS NULL OR g.hs IS NULL THEN coalesce(a0, 0) + a1 * mw + coalesce(a2, 0) * mw * mw
                 WHEN i IS NULL THEN NULL WHEN g.xs[i + 1] = g.xs[i] THEN g.hs[i]
                 ELSE g.hs[i] + (mw - g.xs[i]) * (g.hs[i + 1] - g.hs[i]) / (g.xs[i + 1] - g.xs[i]) END AS heat FROM seg),
e AS (
  SELECT case_id, stage, h.name, reported,
         CASE WHEN NOT known THEN NULL WHEN mw = 0 THEN 0
              ELSE heat * coalesce(g.fp, 0) + coalesce(g.vom, 0) * mw + coalesce(g.fixed, 0) + CASE WHEN prev = 0 THEN coalesce(g.su, 0) ELSE 0 END END AS expected
  FROM h)
SELECT case_id, stage, name, count(*) FILTER (WHERE reported IS NOT NULL AND expected IS NOT NULL) AS hours,
       coalesce(sum(reported) FILTER (WHERE expected IS NOT NULL), 0) AS reported_cost,
       coalesce(sum(expected) FILTER (WHERE reported IS NOT NULL), 0) AS expected_cost,
       reported_cost - expected_cost AS cost_gap, count(*) FILTER (WHERE expected IS NULL) AS unpriced_hours
FROM e GROUP BY ALL
