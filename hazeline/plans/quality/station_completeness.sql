-- Missing, blanked and usable cells per station, measure and month.
-- uses: hourly_cells, clean_weather_readings, clean_air_readings
WITH kept AS (
    SELECT seq, measure_name, cleaned
    FROM clean_weather_readings UNPIVOT (cleaned FOR measure_name IN (temp, prcp, wspd, wdir, pres))
    UNION ALL
    SELECT seq, measure_name, cleaned
    FROM clean_air_readings UNPIVOT (cleaned FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
), cells AS (
    SELECT *, date_trunc('month', local_time)::DATE AS month_start
    FROM hourly_cells LEFT JOIN kept USING (seq, measure_name)
    WHERE copy_no = 1
), months AS (
    SELECT
        station_id, measure_name,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM cells
    GROUP BY station_id, measure_name
)
SELECT
    station_id, measure_name, month_start,
    count(seq) AS readings,
    count(seq) - count(value) AS missing_cells,
    count(value) FILTER (cleaned IS NULL) AS blanked_cells,
    count(DISTINCT date_trunc('hour', local_time)) FILTER (cleaned IS NOT NULL) AS usable_hours,
    100 * usable_hours / (24 * day(last_day(month_start))) AS completeness
FROM months LEFT JOIN cells USING (station_id, measure_name, month_start)
GROUP BY station_id, measure_name, month_start
