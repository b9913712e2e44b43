, b AS (
  SELECT s.case_id, s.stage, c.base_case_id FROM (SELECT DISTINCT case_id, stage FROM realized) s JOIN dispatch_cases c USING (case_id)
  WHERE (c.base_case_id, s.stage) IN (SELECT (case_id, stage) FROM realized)),
kinds AS (
  SELECT DISTINCT case_id, stage, kind FROM realized
  UNION SELECT b.case_id, b.stage, r.kind FROM b JOIN realized r ON r.case_id = b.base_case_id AND r.stage = b.stage),
v AS (
  SELECT case_id, stage, kind, ts,
         sum(value) FILTER (WHERE quantity = CASE kind WHEN 'RenewableNonDispatch' THEN 'ActivePowerTimeSeriesParameter' ELSE 'ActivePowerVariable' END) AS mwh,
         sum(value) FILTER (WHERE quantity = 'ProductionCostExpression') AS cost FROM realized GROUP BY ALL),
both_hours AS (
  SELECT DISTINCT b.case_id, b.stage, x.ts FROM b JOIN realized x ON x.case_id = b.case_id AND x.stage = b.stage
  JOIN realized y ON y.case_id = b.base_case_id AND y.stage = b.stage AND y.ts = x.ts),
own AS (
  SELECT v.case_id, v.stage, v.kind, sum(mwh) AS mwh, sum(cost) AS cost FROM v
  WHERE (case_id, stage) NOT IN (SELECT (case_id, stage) FROM b) OR (case_id, stage, ts) IN (SELECT (case_id, stage, ts) FROM both_hours) GROUP BY ALL),
other AS (
  SELECT h.case_id, h.stage, v.kind, sum(mwh) AS mwh, sum(cost) AS cost
  FROM both_hours h JOIN b USING (case_id, stage) JOIN v ON v.case_id = b.base_case_id AND v.stage = h.stage AND v.ts = h.ts GROUP BY ALL)
SELECT k.case_id, k.stage, k.kind, coalesce(own.mwh, 0) AS energy_mwh, coalesce(own.cost, 0) AS cost,
  CASE WHEN b.base_case_id IS NOT NULL THEN coalesce(own.mwh, 0) - coalesce(other.mwh, 0) END AS energy_change_mwh,
  CASE WHEN b.base_case_id IS NOT NULL THEN coalesce(own.cost, 0) - coalesce(other.cost, 0) END AS cost_change
FROM kinds k LEFT JOIN b USING (case_id, stage) LEFT JOIN own USING (case_id, stage, kind) LEFT JOIN other USING (case_id, stage, kind)
