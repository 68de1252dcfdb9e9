-- The true counts that the coverage job estimates.
-- uses: hourly_cells
SELECT
    dataset, period_label,
    count(DISTINCT seq) AS row_count,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT (station_id, date_trunc('hour', local_time))) AS station_hours
FROM (
    SELECT *, unnest([strftime(local_time, '%Y-%m-%d'), strftime(local_time, '%Y-%m'), 'all']) AS period_label
    FROM hourly_cells
)
GROUP BY ALL
