-- The line of PM2.5 on rain over wet days.
-- uses: archive_days
SELECT
    station_id,
    count(*) AS wet_days,
    min(precipitation_sum) AS rain_min,
    max(precipitation_sum) AS rain_max,
    if(rain_min < rain_max, regr_slope(pm2_5_mean, precipitation_sum), NULL) AS slope,
    avg(pm2_5_mean) - slope * avg(precipitation_sum) AS intercept
FROM archive_days
WHERE precipitation_sum > 0 AND pm2_5_mean IS NOT NULL
GROUP BY station_id
