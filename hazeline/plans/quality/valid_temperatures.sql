-- The temperatures that cleaning keeps.
-- uses: weather_values
SELECT station_id, obs_time, local_time, temp FROM weather_values WHERE copy_no = 1 AND temp BETWEEN 0 AND 45
