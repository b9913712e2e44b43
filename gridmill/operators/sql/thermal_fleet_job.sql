WITH o AS (SELECT item, mttr_h, efor, row_number() OVER () AS ord FROM outage_stats),
s AS (SELECT item, arg_min(mttr_h, ord) AS mttr_h, arg_min(efor, ord) AS efor FROM o GROUP BY item),
u AS (SELECT DISTINCT ON (name, unit_type) * FROM gen_units WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba')),
f AS (
  SELECT u.*, c.* EXCLUDE (name), s.item, s.mttr_h, s.efor,
    CASE WHEN len(curve_mw) >= 2 AND len(curve_mw) = len(curve_heat) THEN 'points' WHEN c.name IS NULL THEN 'none'
         WHEN heat_rate_a2 IS NULL THEN 'linear' ELSE 'quadratic' END AS curve_form,
    (SELECT min(i) FROM range(1, len(curve_mw)) t(i) WHERE curve_mw[i] <= max_mw AND max_mw <= curve_mw[i + 1]) AS i
  FROM u LEFT JOIN heat_rate_coefficients c ON c.name = u.name LEFT JOIN s ON s.item = u.name),
h AS (
  SELECT *, CASE curve_form WHEN 'points' THEN
      CASE WHEN curve_mw[i + 1] = curve_mw[i] THEN curve_heat[i]
           ELSE curve_heat[i] + (max_mw - curve_mw[i]) * (curve_heat[i + 1] - curve_heat[i]) / (curve_mw[i + 1] - curve_mw[i]) END
      WHEN 'none' THEN NULL ELSE coalesce(heat_rate_a0, 0) + heat_rate_a1 * max_mw + coalesce(heat_rate_a2, 0) * max_mw * max_mw END AS full_load_heat
  FROM f)
SELECT name, unit_type, CASE WHEN upper(unit_type) IN ('CA', 'CS') THEN 'CC' ELSE unit_type END AS prime_mover, curve_form, full_load_heat,
  full_load_heat * coalesce(fuel_price, 0) / nullif(max_mw, 0) + coalesce(vom_price, 0) AS full_load_cost, mttr_h,
  CASE WHEN item IS NULL THEN NULL WHEN mttr_h = 0 OR efor = 0 THEN 0 ELSE efor / (mttr_h * (1 - efor)) END AS p_fail,
  list_filter([CASE WHEN curve_form = 'none' THEN 'curve' END, CASE WHEN fuel_price IS NULL THEN 'fuel_price' END, CASE WHEN item IS NULL THEN 'outage' END],
              lambda x: x IS NOT NULL) AS missing
FROM h
