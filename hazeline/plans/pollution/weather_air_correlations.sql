-- Correlations of weather features with pollutants up to three days later.
-- uses: archive_cells
WITH trials AS (
    SELECT *, unnest(['pm2_5_mean', 'pm10_mean', 'ozone_mean', 'carbon_monoxide_mean']) AS pollutant
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_days FROM archive_cells)
    WHERE measure_name IN ('precipitation_sum', 'wind_speed_mean', 'temperature_mean', 'air_pressure')
), paired AS (
    SELECT
        trials.station_id, trials.measure_name AS feature, pollutant, lag_days,
        if(air.value IS NULL, NULL, trials.value) AS x,
        if(trials.value IS NULL, NULL, air.value) AS y
    FROM trials
    LEFT JOIN archive_cells AS air
        ON air.station_id = trials.station_id AND air.measure_name = pollutant
        AND air.obs_date = trials.obs_date + lag_days
)
SELECT
    station_id, feature, pollutant, lag_days,
    count(x) AS pairs,
    if(count(x) >= 3 AND min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM paired
GROUP BY ALL
