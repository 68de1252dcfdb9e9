-- Station-days per province on a grid of rain and PM2.5.
-- uses: province_days
SELECT
    province,
    ceil(precipitation_sum / 5)::BIGINT * 5 AS rain_to,
    ceil(pm2_5_mean / 5)::BIGINT * 5 AS pm_to,
    count(*) AS day_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY province) AS percentage
FROM province_days
WHERE precipitation_sum IS NOT NULL
GROUP BY province, rain_to, pm_to
