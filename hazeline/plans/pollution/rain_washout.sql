-- PM2.5 in the three hours before and after each rain event.
-- uses: stream_rain_events, valid_pm
SELECT
    events.station_id, start_time, end_time, rain_total,
    avg(pm2_5) FILTER (obs_time < start_time) AS pm_before,
    avg(pm2_5) FILTER (obs_time > end_time) AS pm_after
FROM stream_rain_events AS events
LEFT JOIN valid_pm
    ON valid_pm.station_id = events.station_id
    AND obs_time BETWEEN start_time - INTERVAL 3 HOUR AND end_time + INTERVAL 3 HOUR
GROUP BY ALL
