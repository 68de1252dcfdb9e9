-- The stored weather readings, and the first downloaded one of every other station and time.
-- uses: weather_values, load_raw_files
SELECT station_id, obs_time, origin, file_id, temp, prcp, wspd, wdir, pres
FROM (
    SELECT *, 'store' AS origin FROM weather_values
    UNION ALL BY NAME
    SELECT *, 'file' AS origin FROM load_raw_files WHERE dataset = 'weather'
)
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY seq NULLS LAST, file_id, line_no) = 1
