-- The first weather reading of each station and time, repaired.
-- uses: flag_weather_readings
SELECT
    station_id, obs_time, seq,
    if(contains(qa_flags, 'W-BOUND-1'), NULL, temp) AS temp,
    if(contains(qa_flags, 'W-NEG-1'), NULL, COLUMNS(['prcp', 'wspd'])),
    CASE WHEN wspd = 0 THEN 0 WHEN wdir BETWEEN 0 AND 360 THEN wdir END AS wdir,
    pres, qa_flags
FROM flag_weather_readings
WHERE NOT contains(qa_flags, 'GEN-DUP-1')
