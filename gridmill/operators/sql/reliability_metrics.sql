, per_run AS (
  SELECT run_id, weather_year, n_hours, sum(short_hours) AS sh, sum(flag) AS sd, sum(mwh) AS e,
         max(peak_mw) AS pk
  FROM daily GROUP BY ALL)
SELECT weather_year::INT AS weather_year, count(*) AS n_samples, sum(sh) / sum(n_hours) AS lolp,
       avg(sh) AS lolh, avg(sd) AS lold, avg(e) AS eue, coalesce(max(pk), 0) AS peak_mw,
       sum(sh) / sum(n_hours) > 0.001 AS lolp_breach, avg(sd) > 0.1 AS lold_breach
FROM per_run GROUP BY weather_year
