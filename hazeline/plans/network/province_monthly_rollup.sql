-- Monthly PM2.5 per city, province and network.
-- uses: province_days
SELECT
    area_level, area, month_start,
    count(DISTINCT station_id) AS station_count,
    count(*) AS station_days,
    count(*) FILTER (pm2_5_mean > 50) AS polluted_days,
    avg(pm2_5_mean) AS pm2_5_mean,
    quantile_cont(pm2_5_mean, 0.95) AS pm2_5_p95
FROM (SELECT *, 'all' AS network FROM province_days) UNPIVOT (area FOR area_level IN (city, province, network))
GROUP BY ALL
