-- Daily temperature at requested points, from up to four stations within 35 km.
-- uses: daily_temperatures, request_distances
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, obs_date ORDER BY round(km * 1000), station_id) AS place
    FROM request_distances JOIN daily_temperatures USING (station_id)
    WHERE km <= 35 AND obs_date BETWEEN start_date AND end_date
)
SELECT
    request_id, obs_date,
    count(*)::INT AS station_count,
    arg_min(station_id, place) AS nearest_station,
    sum(temperature_mean / greatest(km, 0.1)) / sum(1 / greatest(km, 0.1)) AS temperature_mean
FROM ranked
WHERE place <= 4
GROUP BY ALL
