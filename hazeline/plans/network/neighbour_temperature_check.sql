-- Daily temperatures next to the median of the stations within 10 km.
-- uses: daily_temperatures, station_distances
SELECT
    own.*,
    count(*) AS neighbours,
    median(other.temperature_mean) AS neighbour_median,
    round(abs(own.temperature_mean - neighbour_median), 9) > 3 AS suspect
FROM daily_temperatures AS own
JOIN station_distances ON station_distances.station_id = own.station_id AND km <= 10
JOIN daily_temperatures AS other ON other.station_id = neighbour_id AND other.obs_date = own.obs_date
GROUP BY own.station_id, own.obs_date, own.temperature_mean
HAVING count(*) >= 2
