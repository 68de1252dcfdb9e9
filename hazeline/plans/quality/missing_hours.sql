-- The full hours of local 2024 at which a station has no row.
-- uses: flagged_readings
SELECT dataset, station_id, TIMESTAMPTZ '2024-01-01 00:00:00+07' + to_hours(hour) AS missing_time
FROM (SELECT DISTINCT dataset, station_id FROM flagged_readings), range(8784) AS hours(hour)
EXCEPT
SELECT dataset, station_id, obs_time FROM flagged_readings
