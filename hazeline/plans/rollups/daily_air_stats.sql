-- Clean air quality per day of each station's span.
-- uses: clean_air_readings
WITH dated AS (
    SELECT *, (make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR)::DATE AS obs_date FROM clean_air_readings
), calendar AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM dated
    GROUP BY station_id
)
SELECT
    station_id, obs_date,
    count(obs_time) AS readings,
    avg(pm10) AS pm10_mean,
    quantile_cont(pm10, 0.95) AS pm10_p95,
    avg(pm2_5) AS pm2_5_mean,
    quantile_cont(pm2_5, 0.95) AS pm2_5_p95,
    max(uv_index) AS uv_index_max,
    avg(ozone) AS ozone_mean,
    avg(carbon_monoxide) AS carbon_monoxide_mean,
    array_to_string(list_sort(list_distinct(regexp_extract_all(string_agg(coalesce(qa_flags, '')), '[^;, ]+'))), '; ')
        AS qa_flags
FROM calendar LEFT JOIN dated USING (station_id, obs_date)
GROUP BY ALL
