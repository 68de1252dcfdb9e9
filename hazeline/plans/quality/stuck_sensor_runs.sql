-- Runs of one value that last six hours or more.
-- uses: hourly_cells
WITH marked AS (
    SELECT *, value = lag(value) OVER series AND obs_time <= lag(obs_time) OVER series + INTERVAL 1 HOUR AS goes_on
    FROM hourly_cells
    WHERE copy_no = 1 AND measure_name IN ('temp', 'pres', 'pm2_5', 'ozone')
    WINDOW series AS (PARTITION BY station_id, measure_name ORDER BY obs_time)
), numbered AS (
    SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY station_id, measure_name ORDER BY obs_time) AS run FROM marked
)
SELECT
    station_id, measure_name,
    min(obs_time) AS start_time, max(obs_time) AS end_time, count(*) AS readings, min(value) AS stuck_value
FROM numbered
GROUP BY station_id, measure_name, run
HAVING end_time >= start_time + INTERVAL 6 HOUR
