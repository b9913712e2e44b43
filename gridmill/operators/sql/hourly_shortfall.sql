SELECT weather_year, sample, hour, mw, n_areas FROM hourly WHERE mw > 0
