-- One typed reading per accepted line.
-- uses: raw_cells
FROM (
    SELECT
        file_id, line_no, station_id, dataset, obs_time,
        local_time::DATE AS local_date, hour(local_time)::INT AS local_hour, measure_name, value
    FROM raw_cells
)
PIVOT (
    max(value) FOR measure_name IN (
        'temp', 'prcp', 'wspd', 'wdir', 'pres', 'pm10', 'pm2_5', 'uv_index', 'ozone', 'carbon_monoxide'
    )
)
