-- One row per valid response and point of its axis.
-- uses: invalid_air_responses
SELECT
    response_id,
    to_timestamp(second) AS obs_time,
    station_id,
    strftime(make_timestamp((second + 7 * 3600) * 1000000), '%Y-%m-%d %H:%M:%S+07:00') AS time_text,
    if(isnan(pm10), NULL, pm10) AS pm10,
    if(isnan(pm2_5), NULL, pm2_5) AS pm2_5,
    if(isnan(uv_index), NULL, uv_index) AS uv_index,
    if(isnan(ozone), NULL, ozone) AS ozone,
    if(isnan(carbon_monoxide), NULL, carbon_monoxide) AS carbon_monoxide
FROM (
    SELECT
        response_id, station_id, unnest(range(start_s, end_s, interval_s)) AS second,
        unnest(COLUMNS(['pm10', 'pm2_5', 'uv_index', 'ozone', 'carbon_monoxide']))
    FROM (SELECT DISTINCT * FROM air_responses ANTI JOIN invalid_air_responses USING (response_id))
)
