-- Stored air readings in local time, NaN as null, numbered among the copies of their station and time.
SELECT
    seq, station_id, obs_time, received_at,
    if(isnan(pm10), NULL, pm10) AS pm10,
    if(isnan(pm2_5), NULL, pm2_5) AS pm2_5,
    if(isnan(uv_index), NULL, uv_index) AS uv_index,
    if(isnan(ozone), NULL, ozone) AS ozone,
    if(isnan(carbon_monoxide), NULL, carbon_monoxide) AS carbon_monoxide,
    make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR AS local_time,
    row_number() OVER (PARTITION BY station_id, obs_time ORDER BY seq) AS copy_no
FROM air_hourly
