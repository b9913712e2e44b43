, lh AS (SELECT weather_year, ts, round(sum(mw), 6) AS load_mw FROM loads GROUP BY ALL HAVING sum(mw) IS NOT NULL),
st AS (
  SELECT DISTINCT name, unit_type, max_mw,
    CASE WHEN curve_mw IS NOT NULL AND curve_heat IS NOT NULL AND len(curve_mw) = len(curve_heat) AND len(curve_mw) >= 1
         THEN coalesce(CASE WHEN curve_mw[-1] <> 0 THEN curve_heat[-1] / curve_mw[-1] END * fuel_price, 0) ELSE 0 END
      + coalesce(vom_price, 0) AS price
  FROM gen_units WHERE coalesce(lower(trim(available)) = 'true', false)),
ranked AS (
  SELECT *, round(round(sum(max_mw) OVER (ORDER BY price, name, unit_type ROWS UNBOUNDED PRECEDING), 6) - max_mw, 6) AS cum_before,
         sum(max_mw) OVER () AS total_mw
  FROM st),
d AS (
  SELECT lh.weather_year, lh.ts, r.name, r.unit_type, r.price, r.cum_before,
         greatest(least(r.max_mw, lh.load_mw - r.cum_before), 0) AS mw,
         greatest(lh.load_mw - r.total_mw, 0) AS unserved_mw
  FROM lh, ranked r WHERE lh.load_mw > 0),
pos AS (SELECT * FROM d WHERE mw > 0)
SELECT CAST(weather_year AS INTEGER) AS weather_year, ts, name, unit_type, mw,
       arg_max(price, cum_before) OVER (PARTITION BY weather_year, ts) AS marginal_price, unserved_mw
FROM pos
