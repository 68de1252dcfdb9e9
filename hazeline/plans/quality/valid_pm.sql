-- The PM2.5 values that cleaning keeps.
-- uses: air_values
SELECT station_id, obs_time, local_time, pm2_5
FROM air_values
WHERE copy_no = 1 AND pm2_5 <= coalesce(pm10, pm2_5) AND least(pm10, pm2_5, uv_index, ozone, carbon_monoxide) >= 0
