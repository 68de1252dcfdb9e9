-- The stored air readings, replaced and extended by the newest response for each station and time.
-- uses: air_values, expand_air_responses
SELECT
    station_id, obs_time,
    CASE
        WHEN response_id IS NULL THEN 'kept'
        WHEN count(seq) OVER (PARTITION BY station_id, obs_time) > 0 THEN 'updated'
        ELSE 'inserted'
    END AS outcome,
    response_id, pm10, pm2_5, uv_index, ozone, carbon_monoxide
FROM (
    FROM air_values
    UNION ALL BY NAME
    FROM expand_air_responses JOIN (SELECT DISTINCT response_id, fetched_at FROM air_responses) USING (response_id)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY station_id, obs_time ORDER BY fetched_at DESC NULLS LAST, response_id DESC, seq
)
