, out AS (
  SELECT DISTINCT v.run_id, o.unit_name, h.hour FROM outage_events o JOIN valid v ON v.run_id = o.run_id, range(1, 8785) h(hour)
  WHERE h.hour <= v.n_hours AND TIMESTAMP '2030-01-01' + to_hours(h.hour - 1) >= o.start_ts AND TIMESTAMP '2030-01-01' + to_hours(h.hour - 1) < o.end_ts),
t AS (SELECT (SELECT sum(n_hours) FROM valid) AS hours, (SELECT sum(mw) FROM hourly WHERE mw > 0) AS mwh)
SELECT unit_name, count(*) AS out_hours, count(*) FILTER (WHERE h.mw > 0) AS short_out_hours, coalesce(sum(h.mw), 0) AS unserved_mwh,
       count(*) / any_value(t.hours) AS out_share, coalesce(sum(h.mw), 0) / any_value(t.mwh) AS unserved_share,
       (coalesce(sum(h.mw), 0) / any_value(t.mwh)) / (count(*) / any_value(t.hours)) AS lift
FROM out LEFT JOIN hourly h ON h.run_id = out.run_id AND h.hour = out.hour CROSS JOIN t GROUP BY unit_name
