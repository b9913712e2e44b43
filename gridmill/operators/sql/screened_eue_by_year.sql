, ld AS (
  SELECT l.member + 1997 AS weather_year, b.area,
         CAST(date_diff('hour', TIMESTAMP '2030-01-01', make_timestamp(2030, l.month, l.day, l.period - 1, 0, 0)) + 1 AS INTEGER) AS hour,
         sum(l.mw) AS load_mw
  FROM (SELECT load_name, bus_id, member, month, day, period, max(mw) AS mw FROM area_load
        WHERE NOT (month = 2 AND day = 29) GROUP BY ALL) l
  JOIN grid_buses b ON b.bus_id = l.bus_id WHERE b.area IS NOT NULL GROUP BY ALL HAVING sum(l.mw) IS NOT NULL),
dense AS (
  SELECT r.run_id, ld.area, ld.hour, ld.load_mw,
         coalesce(i.installed_mw, 0) - coalesce(o.out_mw, 0) AS capacity_mw
  FROM ld JOIN adequacy_runs r ON r.weather_year = ld.weather_year AND r.status = 'ok'
  LEFT JOIN installed i ON i.area = ld.area
  LEFT JOIN outmw o ON o.run_id = r.run_id AND o.area = ld.area AND o.hour = ld.hour),
scr AS (SELECT run_id, area, hour, load_mw - capacity_mw AS mw FROM dense WHERE load_mw > capacity_mw),
valid AS (
  SELECT run_id, weather_year, n_hours FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_year, sample ORDER BY finished_at DESC, run_id DESC) AS rn
    FROM adequacy_runs WHERE status = 'ok') WHERE rn = 1),
screen_e AS (
  SELECT v.run_id, v.weather_year, coalesce(sum(s.mw), 0) AS e
  FROM valid v LEFT JOIN scr s ON s.run_id = v.run_id AND s.hour BETWEEN 1 AND v.n_hours GROUP BY ALL),
sampler_k AS (
  SELECT s.run_id, s.area, s.hour, max(s.mw) AS mw FROM shortfall_samples s JOIN valid v ON v.run_id = s.run_id
  WHERE s.mw IS NOT NULL AND s.hour BETWEEN 1 AND v.n_hours GROUP BY ALL),
sampler_e AS (
  SELECT v.run_id, v.weather_year, coalesce(sum(k.mw), 0) AS e FROM valid v LEFT JOIN sampler_k k ON k.run_id = v.run_id
  GROUP BY ALL),
a AS (SELECT weather_year, count(*) AS n_samples, avg(e) AS screen_eue, stddev_samp(e) / sqrt(count(*)) AS screen_std_error
      FROM screen_e GROUP BY weather_year),
b AS (SELECT weather_year, avg(e) AS sampler_eue FROM sampler_e GROUP BY weather_year)
SELECT CAST(a.weather_year AS INTEGER) AS weather_year, a.n_samples, a.screen_eue, a.screen_std_error, b.sampler_eue
FROM a JOIN b ON a.weather_year = b.weather_year
