-- The error of filling known days from days equally far before and after.
-- uses: archive_cells
WITH known AS (
    FROM archive_cells
    WHERE value IS NOT NULL AND measure_name IN ('temperature_mean', 'wind_speed_mean', 'air_pressure', 'pm2_5_mean')
)
SELECT
    middle.station_id, middle.measure_name, 2 * reach - 1 AS gap_days,
    count(*) AS cases,
    avg(abs(middle.value - (earlier.value + later.value) / 2)) AS linear_mae,
    avg(abs(middle.value - earlier.value)) AS carry_mae
FROM (SELECT *, unnest([1, 2, 4, 8]) AS reach FROM known) AS middle
JOIN known AS earlier
    ON earlier.station_id = middle.station_id AND earlier.measure_name = middle.measure_name
    AND earlier.obs_date = middle.obs_date - reach
JOIN known AS later
    ON later.station_id = middle.station_id AND later.measure_name = middle.measure_name
    AND later.obs_date = middle.obs_date + reach
GROUP BY ALL
