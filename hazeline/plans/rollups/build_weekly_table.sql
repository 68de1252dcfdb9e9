-- Pressure per Monday-to-Sunday week.
-- uses: build_daily_table
WITH days AS (
    SELECT *, date_trunc('week', obs_date)::DATE + 6 AS week_end FROM build_daily_table
), weeks AS (
    SELECT station_id, unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM days
    GROUP BY station_id
)
SELECT
    station_id, week_end,
    avg(air_pressure) AS pressure_mean,
    coalesce(stddev_samp(air_pressure), 0) AS pressure_std,
    array_to_string(list_sort(list_distinct(regexp_extract_all(string_agg(coalesce(qa_flags, '')), '[^;, ]+'))), '; ')
        AS qa_flags
FROM weeks LEFT JOIN days USING (station_id, week_end)
GROUP BY ALL
