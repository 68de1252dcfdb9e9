-- Silences of more than three hours between a station's readings.
SELECT
    station_id,
    obs_time AS last_seen,
    lead(obs_time) OVER (PARTITION BY station_id ORDER BY obs_time) AS resumed_at,
    (epoch_us(resumed_at) - epoch_us(obs_time)) / 3600e6 AS silent_hours
FROM weather_hourly
QUALIFY silent_hours > 3
