-- Each station's latest valid temperature and PM2.5.
-- uses: valid_temperatures, valid_pm
FROM (SELECT station_id, max(obs_time) AS temp_time, arg_max(temp, obs_time) AS temp FROM valid_temperatures GROUP BY 1)
FULL JOIN (SELECT station_id, max(obs_time) AS pm_time, arg_max(pm2_5, obs_time) AS pm2_5 FROM valid_pm GROUP BY 1)
    USING (station_id)
