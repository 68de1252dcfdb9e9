-- How far every station is from every requested point.
SELECT
    request_id, start_date, end_date, stations.station_id,
    2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(stations.latitude - point.latitude) / 2) ** 2
            + cos(radians(point.latitude)) * cos(radians(stations.latitude))
            * sin(radians(stations.longitude - point.longitude) / 2) ** 2
    ))) AS km
FROM extract_requests AS point
JOIN stations ON isfinite(point.latitude + point.longitude + stations.latitude + stations.longitude)
