-- The first timely weather and air readings of the same station and time, repaired.
-- uses: weather_values, air_values
WITH weather AS (
    FROM weather_values
    WHERE received_at <= obs_time + INTERVAL 72 HOUR
    QUALIFY seq = min(seq) OVER (PARTITION BY station_id, obs_time)
), air AS (
    SELECT *, least(pm10, pm2_5, uv_index, ozone, carbon_monoxide) < 0 AS is_negative
    FROM air_values
    WHERE received_at <= obs_time + INTERVAL 72 HOUR
    QUALIFY seq = min(seq) OVER (PARTITION BY station_id, obs_time)
)
SELECT
    station_id, obs_time,
    greatest(weather.received_at, air.received_at) AS paired_at,
    if(temp BETWEEN 0 AND 45, temp, NULL) AS temp,
    if(prcp < 0 OR wspd < 0, NULL, COLUMNS(['prcp', 'wspd'])),
    CASE WHEN wspd = 0 THEN 0 WHEN wdir BETWEEN 0 AND 360 THEN wdir END AS wdir,
    pres,
    if(is_negative OR pm2_5 > pm10, NULL, COLUMNS(['pm10', 'pm2_5'])),
    if(uv_index > 0.1 AND hour(air.local_time) NOT BETWEEN 6 AND 18, 0, if(is_negative, NULL, uv_index)) AS uv_index,
    if(is_negative, NULL, COLUMNS(['ozone', 'carbon_monoxide']))
FROM weather JOIN air USING (station_id, obs_time)
