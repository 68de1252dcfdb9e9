-- Valid temperatures that jump away from both neighbours in time.
-- uses: valid_temperatures
SELECT
    station_id, obs_time, temp,
    lag(temp) OVER series AS previous_temp,
    lead(temp) OVER series AS next_temp,
    CASE
        WHEN round(temp - previous_temp, 9) > 5 AND round(temp - next_temp, 9) > 5 THEN 'up'
        WHEN round(previous_temp - temp, 9) > 5 AND round(next_temp - temp, 9) > 5 THEN 'down'
    END AS direction
FROM valid_temperatures
WINDOW series AS (PARTITION BY station_id ORDER BY obs_time)
QUALIFY direction IS NOT NULL
    AND lag(obs_time) OVER series >= obs_time - INTERVAL 2 HOUR
    AND lead(obs_time) OVER series <= obs_time + INTERVAL 2 HOUR
