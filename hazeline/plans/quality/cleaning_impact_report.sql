-- What cleaning and filling did to each station.
-- uses: weather_values, air_values, build_daily_table
WITH weather_in AS (
    SELECT station_id, count(*) AS n, sum(5 - list_count([temp, prcp, wspd, wdir, pres])) AS nulls
    FROM weather_values GROUP BY ALL
), air_in AS (
    SELECT station_id, count(*) AS n, sum(5 - list_count([pm10, pm2_5, uv_index, ozone, carbon_monoxide])) AS nulls
    FROM air_values GROUP BY ALL
), weather_out AS (
    SELECT
        station_id, count(*) AS n, sum(5 - list_count([temp, prcp, wspd, wdir, pres])) AS nulls,
        count(*) FILTER (contains(qa_flags, 'W-LOGIC-1')) AS corrected
    FROM clean_weather_readings GROUP BY ALL
), air_out AS (
    SELECT
        station_id, count(*) AS n, sum(5 - list_count([pm10, pm2_5, uv_index, ozone, carbon_monoxide])) AS nulls,
        count(*) FILTER (contains(qa_flags, 'AQ-LOGIC-2')) AS corrected
    FROM clean_air_readings GROUP BY ALL
), weather_days AS (
    SELECT station_id, count(*) AS n, sum(list_count([*COLUMNS('^(temperature|precipitation|wind|air)_')])) AS known
    FROM daily_weather_stats GROUP BY ALL
), air_days AS (
    SELECT station_id, sum(list_count([*COLUMNS('^(pm|uv|ozone|carbon)')])) AS known FROM daily_air_stats GROUP BY ALL
), merged AS (
    SELECT
        station_id, count(*) AS n,
        sum(list_count([*COLUMNS('^(temperature|precipitation|wind|air)_')])) AS weather_known,
        sum(list_count([*COLUMNS('^(pm|uv|ozone|carbon)')])) AS air_known
    FROM build_daily_table GROUP BY ALL
)
SELECT coalesce(COLUMNS(*), 0)::BIGINT
FROM (
    SELECT
        station_id,
        weather_in.n AS weather_rows, air_in.n AS air_rows,
        weather_in.nulls AS weather_nan_cells, air_in.nulls AS air_nan_cells,
        weather_in.n - weather_out.n AS weather_duplicates, air_in.n - air_out.n AS air_duplicates,
        weather_out.n AS weather_rows_hourly, air_out.n AS air_rows_hourly,
        weather_out.nulls - weather_in.nulls AS weather_nullified, air_out.nulls - air_in.nulls AS air_nullified,
        weather_out.corrected AS weather_corrected, air_out.corrected AS air_corrected,
        weather_known - weather_days.known AS weather_interpolated, air_known - air_days.known AS air_interpolated,
        weather_days.n AS daily_rows,
        0 AS precipitation_filled_zero,
        merged.n AS total_rows,
        16 AS total_columns,
        14 * merged.n - weather_known - air_known AS remaining_nan_cells
    FROM merged
    LEFT JOIN weather_in USING (station_id)
    LEFT JOIN air_in USING (station_id)
    LEFT JOIN weather_out USING (station_id)
    LEFT JOIN air_out USING (station_id)
    LEFT JOIN weather_days USING (station_id)
    LEFT JOIN air_days USING (station_id)
)
