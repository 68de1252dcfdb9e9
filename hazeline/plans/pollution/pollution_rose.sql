-- PM2.5 by the wind direction at the same instant.
-- uses: clean_weather_readings, valid_pm
SELECT
    station_id,
    floor((wdir + 11.25) / 22.5)::INT % 16 AS sector,
    count(*) AS readings,
    count(*) FILTER (pm2_5 > 50) AS polluted_readings,
    avg(pm2_5) AS pm2_5_mean,
    100 * sum(pm2_5) / nullif(sum(sum(pm2_5)) OVER (PARTITION BY station_id), 0) AS load_percentage
FROM clean_weather_readings JOIN valid_pm USING (station_id, obs_time)
WHERE wspd > 0 AND wdir IS NOT NULL
GROUP BY station_id, sector
