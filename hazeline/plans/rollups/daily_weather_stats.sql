-- Clean weather per day of each station's span.
-- uses: clean_weather_readings
WITH dated AS (
    SELECT *, (make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR)::DATE AS obs_date FROM clean_weather_readings
), calendar AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM dated
    GROUP BY station_id
)
SELECT
    station_id, obs_date,
    count(obs_time) AS readings,
    avg(temp) AS temperature_mean,
    quantile_cont(temp, 0.5) AS temperature_p50,
    quantile_cont(temp, 0.95) AS temperature_p95,
    coalesce(sum(prcp), 0) AS precipitation_sum,
    avg(wspd) AS wind_speed_mean,
    CASE WHEN sqrt(avg(sin(radians(wdir))) ** 2 + avg(cos(radians(wdir))) ** 2) >= 1e-9 THEN
        (round(degrees(atan2(avg(sin(radians(wdir))), avg(cos(radians(wdir))))), 9) + 360) % 360
    END AS wind_direction_mean,
    avg(pres) AS air_pressure,
    array_to_string(list_sort(list_distinct(regexp_extract_all(string_agg(coalesce(qa_flags, '')), '[^;, ]+'))), '; ')
        AS qa_flags
FROM calendar LEFT JOIN dated USING (station_id, obs_date)
GROUP BY ALL
