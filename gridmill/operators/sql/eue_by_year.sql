SELECT weather_year::INT AS weather_year, count(*) AS n_samples, avg(e) AS eue,
       stddev_samp(e) / sqrt(count(*)) AS std_error
FROM energy GROUP BY weather_year
