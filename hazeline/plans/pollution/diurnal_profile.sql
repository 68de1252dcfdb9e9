-- PM2.5 by kind of day and local hour.
-- uses: valid_pm
SELECT
    station_id,
    CASE
        WHEN EXISTS (FROM holidays WHERE local_time::DATE BETWEEN start_date AND end_date) THEN 'holiday'
        WHEN isodow(local_time) >= 6 THEN 'weekend'
        ELSE 'workday'
    END AS day_type,
    hour(local_time)::INT AS local_hour,
    count(*) AS readings,
    avg(pm2_5) AS pm2_5_mean,
    max(pm2_5) AS pm2_5_max
FROM valid_pm
GROUP BY station_id, day_type, local_hour
