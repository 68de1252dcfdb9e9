-- The highest eight-hour mean of ozone per day.
-- uses: clean_air_readings
WITH hours AS (
    SELECT
        station_id,
        date_trunc('hour', make_timestamp(epoch_us(obs_time))) + INTERVAL 7 HOUR AS hour,
        avg(ozone) AS mean
    FROM clean_air_readings
    WHERE ozone IS NOT NULL
    GROUP BY ALL
), windows AS (
    SELECT station_id, hour, avg(mean) OVER recent AS running
    FROM hours
    WINDOW recent AS (PARTITION BY station_id ORDER BY hour RANGE INTERVAL 7 HOUR PRECEDING)
    QUALIFY count(*) OVER recent >= 6
)
SELECT
    station_id, hour::DATE AS obs_date,
    count(*)::INT AS window_count,
    max(running) AS ozone_8h_max,
    first(hour(hour) ORDER BY round(running, 9) DESC, hour)::INT AS peak_hour
FROM windows
GROUP BY ALL
