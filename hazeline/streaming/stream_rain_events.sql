-- Wet readings at most three hours apart, as events.
-- uses: clean_weather_readings
WITH wet AS (
    SELECT *, obs_time > lag(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) + INTERVAL 3 HOUR AS after_gap
    FROM clean_weather_readings
    WHERE prcp > 0
)
SELECT
    station_id, min(obs_time) AS start_time, max(obs_time) AS end_time,
    count(*) AS wet_readings, sum(prcp) AS rain_total, max(prcp) AS rain_peak
FROM (SELECT *, sum(if(after_gap, 1, 0)) OVER (PARTITION BY station_id ORDER BY obs_time) AS event FROM wet)
GROUP BY station_id, event
