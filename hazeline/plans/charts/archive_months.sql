-- The archived days of every month from a station's first to its last; an empty month has one row of nulls.
-- uses: archive_days
SELECT *, strftime(month_start, '%m/%Y') AS month_label
FROM (
    SELECT
        station_id,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM archive_days
    GROUP BY station_id
)
LEFT JOIN archive_days USING (station_id, month_start)
