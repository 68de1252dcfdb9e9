-- Every air reading with the rules it breaks.
-- uses: air_values
SELECT
    seq, station_id, obs_time, pm10, pm2_5, uv_index, ozone, carbon_monoxide,
    concat_ws(
        '; ',
        CASE WHEN least(pm10, pm2_5, uv_index, ozone, carbon_monoxide) < 0 THEN 'AQ-NEG-1' END,
        CASE WHEN pm2_5 > pm10 THEN 'AQ-LOGIC-1' END,
        CASE WHEN uv_index > 0.1 AND hour(local_time) NOT BETWEEN 6 AND 18 THEN 'AQ-LOGIC-2' END,
        CASE WHEN pm10 + pm2_5 + uv_index + ozone + carbon_monoxide IS NULL THEN 'MISSING-1' END,
        CASE WHEN copy_no > 1 THEN 'GEN-DUP-1' END
    ) AS qa_flags
FROM air_values
