, eue AS (SELECT weather_year, avg(e) AS eue FROM energy GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY eue DESC, weather_year) AS INTEGER) AS rank,
       weather_year::INT AS weather_year, eue
FROM eue ORDER BY eue DESC, weather_year LIMIT 5
