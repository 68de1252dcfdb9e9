-- Valid temperatures per day of each station's own zone. Abbreviations that only DuckDB knows are no IANA names.
-- uses: valid_temperatures
WITH zones AS (
    SELECT station_id, report_zone
    FROM stations SEMI JOIN pg_timezone_names() ON name = report_zone
    WHERE length(report_zone) != 3 OR report_zone IN ('UTC', 'GMT', 'WET', 'CET', 'MET', 'EET', 'EST', 'MST', 'HST')
), days AS (
    SELECT
        station_id,
        coalesce(report_zone, 'Asia/Ho_Chi_Minh') AS zone_used,
        timezone(zone_used, obs_time)::DATE AS obs_date,
        count(*) AS readings,
        avg(temp) AS temperature_mean
    FROM valid_temperatures LEFT JOIN zones USING (station_id)
    GROUP BY ALL
)
SELECT
    station_id, obs_date, zone_used,
    (epoch(timezone(zone_used, (obs_date + 1)::TIMESTAMP)) - epoch(timezone(zone_used, obs_date::TIMESTAMP))) / 3600
        AS day_hours,
    readings, temperature_mean
FROM days
