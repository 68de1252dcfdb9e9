-- Monthly PM2.5 and its index.
-- uses: archive_months
SELECT
    station_id, month_start, month_label,
    avg(pm2_5_mean) AS pm2_5_mean,
    100 * avg(pm2_5_mean) / nullif(avg(avg(pm2_5_mean)) OVER (PARTITION BY station_id), 0) AS aqi_index_100
FROM archive_months
GROUP BY station_id, month_start, month_label
