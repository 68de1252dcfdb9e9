-- Mean PM2.5 by month number and weekday.
-- uses: archive_days
FROM (
    SELECT station_id, month(obs_date)::INT AS month_no, lower(strftime(obs_date, '%a')) AS weekday, pm2_5_mean
    FROM archive_days
    WHERE pm2_5_mean IS NOT NULL
)
PIVOT (avg(pm2_5_mean) FOR weekday IN ('mon', 'tue', 'wed', 'thu', 'fri', 'sat', 'sun'))
