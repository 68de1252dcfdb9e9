-- Each measure of each hour from the nearest of a point's four stations that has it.
-- uses: weather_values, request_distances
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY request_id ORDER BY round(km * 1000), station_id) AS place
    FROM request_distances JOIN weather_values USING (station_id)
    WHERE km <= 35 AND copy_no = 1 AND local_time = date_trunc('hour', local_time)
        AND local_time::DATE BETWEEN start_date AND end_date
)
SELECT
    request_id, obs_time,
    count(*)::INT AS station_count,
    arg_min(station_id, place) AS nearest_station,
    arg_min(COLUMNS(['temp', 'prcp', 'wspd', 'wdir', 'pres']), place)
FROM ranked
WHERE place <= 4
GROUP BY ALL
