-- Stored weather readings in local time, NaN as null, numbered among the copies of their station and time.
SELECT
    seq, station_id, obs_time, received_at,
    if(isnan(temp), NULL, temp) AS temp,
    if(isnan(prcp), NULL, prcp) AS prcp,
    if(isnan(wspd), NULL, wspd) AS wspd,
    if(isnan(wdir), NULL, wdir) AS wdir,
    if(isnan(pres), NULL, pres) AS pres,
    make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR AS local_time,
    row_number() OVER (PARTITION BY station_id, obs_time ORDER BY seq) AS copy_no
FROM weather_hourly
