-- The readings of both feeds with their flags as a list.
-- uses: flag_weather_readings, flag_air_readings
SELECT 'weather' AS dataset, seq, station_id, obs_time, string_split(qa_flags, '; ') AS flags FROM flag_weather_readings
UNION ALL
SELECT 'air_quality', seq, station_id, obs_time, string_split(qa_flags, '; ') FROM flag_air_readings
