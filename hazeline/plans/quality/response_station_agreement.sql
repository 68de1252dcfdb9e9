-- How the newest clean response differs from the station's own clean reading.
-- uses: upsert_air_responses, clean_air_readings
WITH service AS (
    WITH air_hourly AS (
        SELECT *, 0 AS seq, obs_time AS received_at FROM upsert_air_responses WHERE response_id IS NOT NULL
    )
    FROM ${clean_air_readings} UNPIVOT (fetched FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
), own AS (
    FROM clean_air_readings UNPIVOT (measured FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
)
SELECT
    station_id, measure_name,
    count(*) AS pairs,
    avg(measured) AS station_mean,
    avg(fetched) - avg(measured) AS bias,
    avg(abs(fetched - measured)) AS mae,
    sqrt(avg((fetched - measured) ** 2)) AS rmse
FROM service JOIN own USING (station_id, obs_time, measure_name)
GROUP BY ALL
