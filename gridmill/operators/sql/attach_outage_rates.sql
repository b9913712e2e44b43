WITH s AS (SELECT item, mttr_h, efor, row_number() OVER () AS ord FROM outage_stats),
f AS (SELECT item, arg_min(mttr_h, ord) AS mttr_h, arg_min(efor, ord) AS efor FROM s GROUP BY item),
n AS (SELECT DISTINCT name FROM gen_units)
SELECT n.name, f.item IS NOT NULL AS matched, f.mttr_h, f.efor,
       CASE WHEN f.item IS NULL THEN NULL WHEN f.mttr_h = 0 OR f.efor = 0 THEN 0.0
            WHEN f.efor = 1 THEN NULL ELSE f.efor / (f.mttr_h * (1 - f.efor)) END AS p_fail
FROM n LEFT JOIN f ON f.item = n.name
