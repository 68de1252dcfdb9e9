-- The daily table per calendar month.
-- uses: build_daily_table
WITH days AS (
    SELECT *, date_trunc('month', obs_date)::DATE AS month_start FROM build_daily_table
), months AS (
    SELECT
        station_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM days
    GROUP BY station_id
)
SELECT
    station_id, month_start,
    avg(temperature_mean) AS temperature_mean,
    quantile_cont(temperature_p50, 0.5) AS temperature_p50,
    quantile_cont(temperature_p95, 0.95) AS temperature_p95,
    coalesce(sum(precipitation_sum), 0) AS precipitation_total,
    count(*) FILTER (round(precipitation_sum, 9) >= 1) AS rainy_days_count,
    avg(wind_speed_mean) AS wind_speed_mean,
    avg(pm2_5_mean) AS pm2_5_mean,
    count(*) FILTER (round(pm2_5_mean, 9) > 50) AS polluted_days_count,
    array_to_string(list_sort(list_distinct(regexp_extract_all(string_agg(coalesce(qa_flags, '')), '[^;, ]+'))), '; ')
        AS qa_flags,
    100 * avg(pm2_5_mean) / nullif(avg(avg(pm2_5_mean)) OVER (PARTITION BY station_id), 0) AS aqi_index_100
FROM months LEFT JOIN days USING (station_id, month_start)
GROUP BY station_id, month_start
