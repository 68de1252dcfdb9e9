-- The stream ends with what cleaning the whole table gives.
-- uses: clean_weather_readings
FROM clean_weather_readings
