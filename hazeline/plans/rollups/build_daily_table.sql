-- Both sides' days, each filled within its own span, side by side.
-- uses: daily_weather_stats, daily_air_stats
WITH cells AS (
    FROM daily_weather_stats
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (station_id, obs_date, readings, qa_flags))))
    UNION ALL
    FROM daily_air_stats
    UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (station_id, obs_date, readings, qa_flags))))
), known AS (
    FROM cells WHERE value IS NOT NULL
), filled AS (
    SELECT
        cells.station_id, cells.obs_date, cells.measure,
        CASE
            WHEN cells.value IS NOT NULL THEN cells.value
            WHEN earlier.value IS NULL OR later.value IS NULL THEN coalesce(earlier.value, later.value)
            ELSE earlier.value + (later.value - earlier.value)
                * (cells.obs_date - earlier.obs_date) / (later.obs_date - earlier.obs_date)
        END AS value
    FROM cells
    ASOF LEFT JOIN known AS earlier
        ON earlier.station_id = cells.station_id AND earlier.measure = cells.measure
        AND earlier.obs_date <= cells.obs_date
    ASOF LEFT JOIN known AS later
        ON later.station_id = cells.station_id AND later.measure = cells.measure AND later.obs_date >= cells.obs_date
), days AS (
    FROM filled
    PIVOT (
        max(value) FOR measure IN (
            'temperature_mean', 'temperature_p50', 'temperature_p95', 'precipitation_sum', 'wind_speed_mean',
            'wind_direction_mean', 'air_pressure', 'pm10_mean', 'pm10_p95', 'pm2_5_mean', 'pm2_5_p95',
            'uv_index_max', 'ozone_mean', 'carbon_monoxide_mean'
        )
    )
), flags AS (
    SELECT
        station_id, obs_date,
        array_to_string(list_sort(list_distinct(regexp_extract_all(string_agg(qa_flags), '[^;, ]+'))), '; ') AS qa_flags
    FROM cells
    GROUP BY ALL
)
FROM days JOIN flags USING (station_id, obs_date)
