-- Monthly counts of rainy and polluted days.
-- uses: archive_months
SELECT
    station_id, month_start, month_label,
    count(*) FILTER (precipitation_sum >= 1) AS rainy_days_count,
    count(*) FILTER (pm2_5_mean > 50) AS polluted_days_count
FROM archive_months
GROUP BY ALL
