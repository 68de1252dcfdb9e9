-- Days per direction sector and speed class.
-- uses: archive_days
WITH days AS (
    SELECT
        station_id, obs_date,
        (floor((wind_direction_mean + 11.25) / 22.5)::INT % 16 + 16) % 16 AS sector,
        min(wind_speed_mean) OVER (PARTITION BY station_id) AS low,
        max(wind_speed_mean) OVER (PARTITION BY station_id) AS high,
        if(low = high, 6, 1 + floor(round(5 * (wind_speed_mean - low) / (high - low), 9)))::INT AS speed_class
    FROM archive_days
    WHERE wind_direction_mean IS NOT NULL AND wind_speed_mean IS NOT NULL
), cells AS (
    SELECT station_id, sector::INT AS sector, speed_class::INT AS speed_class
    FROM (SELECT DISTINCT station_id FROM days), range(16) AS sectors(sector), range(1, 7) AS classes(speed_class)
)
SELECT
    station_id, sector, speed_class,
    count(obs_date) AS day_count,
    100 * count(obs_date) / sum(count(obs_date)) OVER (PARTITION BY station_id) AS percentage
FROM cells LEFT JOIN days USING (station_id, sector, speed_class)
GROUP BY station_id, sector, speed_class
