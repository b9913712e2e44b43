, days AS (SELECT month(d) AS month, day(d) AS day FROM range(DATE '2030-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)),
pr AS (SELECT DISTINCT source_file, profile, CASE WHEN source_file LIKE 'rooftop/%' THEN 48 ELSE 24 END AS n FROM weather_profiles),
ph AS (SELECT source_file, profile, month, day, p AS period FROM pr CROSS JOIN days, range(1, 49) t(p) WHERE p <= n),
lh AS (SELECT load_name, member, month, day, p AS period FROM (SELECT DISTINCT load_name, member FROM area_load) CROSS JOIN days, range(1, 25) t(p)),
ch AS (SELECT s.*, h.ts FROM (SELECT DISTINCT case_id, stage, quantity, kind, name FROM realized) s JOIN (SELECT DISTINCT case_id, stage, ts FROM realized) h USING (case_id, stage)),
ys AS (SELECT weather_year, sample, coalesce(bool_or(status = 'ok'), false) AS ok FROM adequacy_runs GROUP BY ALL)
SELECT 'unit_bus' AS "check", count(*) AS n_checked, count(*) FILTER (WHERE bus_id NOT IN (SELECT bus_id FROM grid_buses)) AS n_failed FROM gen_units
UNION ALL SELECT 'line_bus', count(*), count(*) FILTER (WHERE from_bus NOT IN (SELECT bus_id FROM grid_buses) OR to_bus NOT IN (SELECT bus_id FROM grid_buses)) FROM grid_lines
UNION ALL SELECT 'unit_outage', count(DISTINCT name), count(DISTINCT name) FILTER (WHERE name NOT IN (SELECT item FROM outage_stats WHERE item IS NOT NULL)) FROM gen_units
UNION ALL SELECT 'unit_fuel', count(*), count(*) FILTER (WHERE fuel_price IS NULL) FROM gen_units WHERE lower(unit_type) NOT IN ('pve', 'wt', 'hy', 'ba')
UNION ALL SELECT 'profile_hours', (SELECT count(*) FROM ph), (SELECT count(*) FROM ph ANTI JOIN (SELECT * FROM weather_profiles WHERE value IS NOT NULL) w USING (source_file, profile, month, day, period))
UNION ALL SELECT 'load_hours', (SELECT count(*) FROM lh), (SELECT count(*) FROM lh ANTI JOIN (SELECT * FROM area_load WHERE mw IS NOT NULL) w USING (load_name, member, month, day, period))
UNION ALL SELECT 'run_missing', count(*), count(*) FILTER (WHERE NOT ok) FROM ys
UNION ALL SELECT 'case_hours', (SELECT count(*) FROM ch), (SELECT count(*) FROM ch ANTI JOIN (SELECT * FROM realized WHERE value IS NOT NULL) w USING (case_id, stage, quantity, kind, name, ts))
