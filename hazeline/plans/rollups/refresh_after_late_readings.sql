-- The days of the full daily table that the table of timely readings lacks or has differently.
-- uses: build_daily_table
WITH timely_weather AS (
    FROM weather_hourly WHERE received_at <= obs_time + INTERVAL 24 HOUR
), timely_air AS (
    FROM air_hourly WHERE received_at <= obs_time + INTERVAL 24 HOUR
), published AS (
    WITH weather_hourly AS (FROM timely_weather), air_hourly AS (FROM timely_air)
    SELECT station_id, obs_date, qa_flags AS old_flags, [*COLUMNS(* EXCLUDE (station_id, obs_date, qa_flags))] AS was
    FROM ${build_daily_table}
), rebuilt AS (
    SELECT *, [*COLUMNS(* EXCLUDE (station_id, obs_date, qa_flags))] AS now FROM build_daily_table
)
SELECT
    station_id, obs_date,
    if(was IS NULL, 'inserted', 'updated') AS outcome,
    rebuilt.* EXCLUDE (station_id, obs_date, now)
FROM rebuilt LEFT JOIN published USING (station_id, obs_date)
WHERE qa_flags IS DISTINCT FROM old_flags
    OR list_bool_or(list_transform(
        now, lambda value, n: (value IS NULL) != (was[n] IS NULL) OR abs(value - was[n]) > 0.000001
    ))
