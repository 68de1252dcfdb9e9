-- The ten most polluted stations per province and month.
-- uses: province_days
SELECT
    province, month_start,
    row_number() OVER (
        PARTITION BY province, month_start ORDER BY polluted_days DESC, round(pm2_5_mean, 9) DESC, station_id
    )::INT AS place,
    station_id, station_name, day_count, polluted_days, pm2_5_mean
FROM (
    SELECT
        province, month_start, station_id, station_name,
        count(*) AS day_count, count(*) FILTER (pm2_5_mean > 50) AS polluted_days, avg(pm2_5_mean) AS pm2_5_mean
    FROM province_days
    GROUP BY ALL
)
WHERE day_count >= 20
QUALIFY place <= 10
