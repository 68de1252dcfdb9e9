-- Exact percentiles of valid PM2.5 per station and year.
-- uses: valid_pm
SELECT
    station_id, year(local_time)::INT AS obs_year,
    count(*) AS readings,
    quantile_cont(pm2_5, 0.5) AS pm2_5_p50,
    quantile_cont(pm2_5, 0.95) AS pm2_5_p95,
    quantile_cont(pm2_5, 0.99) AS pm2_5_p99
FROM valid_pm
GROUP BY ALL
