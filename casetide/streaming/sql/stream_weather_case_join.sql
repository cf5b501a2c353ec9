SELECT * FROM clean_weather_readings JOIN panel_cases USING (municipality, day)
