SELECT weather_year, sample, date, flag FROM daily
