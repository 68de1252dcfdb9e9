-- The cells that only the service has, scaled to the station's own instruments.
-- uses: upsert_air_responses, clean_air_readings
WITH service AS (
    WITH air_hourly AS (
        SELECT *, 0 AS seq, obs_time AS received_at FROM upsert_air_responses WHERE response_id IS NOT NULL
    )
    FROM ${clean_air_readings}
    UNPIVOT (service_value FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
), own AS (
    FROM clean_air_readings UNPIVOT (measured FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
)
SELECT
    station_id, obs_time, measure_name, service_value,
    count(measured) OVER series AS pair_count,
    coalesce(sum(measured) OVER series / nullif(sum(if(measured IS NULL, 0, service_value)) OVER series, 0), 1)
        AS factor,
    service_value * factor AS filled_value
FROM service LEFT JOIN own USING (station_id, obs_time, measure_name)
WINDOW series AS (PARTITION BY station_id, measure_name)
QUALIFY measured IS NULL
