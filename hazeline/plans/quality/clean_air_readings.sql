-- The first air reading of each station and time, repaired.
-- uses: flag_air_readings
SELECT
    station_id, obs_time, seq,
    if(contains(qa_flags, 'AQ-NEG-1') OR contains(qa_flags, 'AQ-LOGIC-1'), NULL, COLUMNS(['pm10', 'pm2_5'])),
    CASE WHEN contains(qa_flags, 'AQ-LOGIC-2') THEN 0 WHEN NOT contains(qa_flags, 'AQ-NEG-1') THEN uv_index END
        AS uv_index,
    if(contains(qa_flags, 'AQ-NEG-1'), NULL, COLUMNS(['ozone', 'carbon_monoxide'])),
    qa_flags
FROM flag_air_readings
WHERE NOT contains(qa_flags, 'GEN-DUP-1')
