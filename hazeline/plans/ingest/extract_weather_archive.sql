-- The stored readings that each request asks for.
-- uses: weather_values
SELECT
    request_id, seq, station_id,
    strftime(local_time, '%Y-%m-%d %H:%M:%S+07:00') AS time_text,
    if(wanted IS NULL OR list_contains(wanted, 'temp'), temp, NULL) AS temp,
    if(wanted IS NULL OR list_contains(wanted, 'prcp'), prcp, NULL) AS prcp,
    if(wanted IS NULL OR list_contains(wanted, 'wspd'), wspd, NULL) AS wspd,
    if(wanted IS NULL OR list_contains(wanted, 'wdir'), wdir, NULL) AS wdir,
    if(wanted IS NULL OR list_contains(wanted, 'pres'), pres, NULL) AS pres
FROM extract_requests JOIN weather_values USING (station_id)
WHERE local_time::DATE BETWEEN start_date AND end_date
