, st AS (SELECT item, efor, row_number() OVER () AS ord FROM outage_stats),
fe AS (SELECT item, arg_min(efor, ord) AS efor FROM st GROUP BY item),
n AS (SELECT count(*) AS n FROM adequacy_runs WHERE status = 'ok'),
h AS (SELECT unit_name, count(*) AS out_hours FROM oh GROUP BY ALL)
SELECT u.unit_name, n.n AS n_runs_total, CAST(coalesce(h.out_hours, 0) AS BIGINT) AS out_hours,
       coalesce(h.out_hours, 0) / (n.n * 8760.0) AS observed_rate, fe.efor
FROM (SELECT DISTINCT unit_name FROM outage_events) u CROSS JOIN n
LEFT JOIN h USING (unit_name) LEFT JOIN fe ON fe.item = u.unit_name
