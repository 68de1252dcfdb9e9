-- Hours from measuring to the first arrival, per station and month.
-- uses: hourly_cells
SELECT
    dataset, station_id, date_trunc('month', local_time)::DATE AS month_start,
    count(*) AS readings,
    quantile_cont(delay, 0.5) AS delay_p50,
    quantile_cont(delay, 0.99) AS delay_p99,
    max(delay) AS delay_max
FROM (
    SELECT DISTINCT dataset, station_id, local_time, (epoch_us(received_at) - epoch_us(obs_time)) / 3600e6 AS delay
    FROM hourly_cells
    WHERE copy_no = 1
)
GROUP BY ALL
