-- The great-circle distance between every two stations that have coordinates.
WITH placed AS (FROM stations WHERE isfinite(latitude) AND isfinite(longitude))
SELECT
    here.station_id, there.station_id AS neighbour_id,
    2 * 6371 * asin(sqrt(least(
        1,
        sin(radians(there.latitude - here.latitude) / 2) ** 2
            + cos(radians(here.latitude)) * cos(radians(there.latitude))
            * sin(radians(there.longitude - here.longitude) / 2) ** 2
    ))) AS km
FROM placed AS here JOIN placed AS there ON here.station_id != there.station_id
