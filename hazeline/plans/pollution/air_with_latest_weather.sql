-- Each clean air reading with the latest weather of the three hours before.
-- uses: clean_air_readings, clean_weather_readings
WITH matches AS (
    SELECT air.seq, weather.obs_time AS weather_time, temp, prcp, wspd, wdir, pres
    FROM clean_air_readings AS air
    ASOF JOIN clean_weather_readings AS weather
        ON weather.station_id = air.station_id AND weather.obs_time <= air.obs_time
    WHERE weather.obs_time >= air.obs_time - INTERVAL 3 HOUR
)
SELECT station_id, obs_time, pm10, pm2_5, matches.* EXCLUDE (seq) FROM clean_air_readings LEFT JOIN matches USING (seq)
