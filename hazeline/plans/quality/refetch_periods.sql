-- Missing hours at most a day apart, as periods.
-- uses: missing_hours
WITH marked AS (
    SELECT
        *,
        missing_time > lag(missing_time) OVER (PARTITION BY dataset, station_id ORDER BY missing_time)
            + INTERVAL 24 HOUR AS opens
    FROM missing_hours
)
SELECT dataset, station_id, min(missing_time) AS start_time, max(missing_time) AS end_time, count(*) AS missing_hours
FROM (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY dataset, station_id ORDER BY missing_time) AS period FROM marked
)
GROUP BY dataset, station_id, period
