SELECT weather_year, sample, date, mwh FROM daily
