, by_area AS (SELECT weather_year, area, sum(mw) AS mwh FROM rows GROUP BY ALL),
n_runs AS (SELECT weather_year, count(*) AS n FROM valid GROUP BY ALL)
SELECT b.weather_year::INT AS weather_year, b.area, b.mwh / n.n AS mwh_per_sample,
       CASE WHEN sum(b.mwh) OVER (PARTITION BY b.weather_year) = 0 THEN NULL
            ELSE b.mwh / sum(b.mwh) OVER (PARTITION BY b.weather_year) END AS share
FROM by_area b JOIN n_runs n USING (weather_year)
