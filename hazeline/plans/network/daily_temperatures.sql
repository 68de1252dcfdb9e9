-- Each station's mean valid temperature per local day.
-- uses: valid_temperatures
SELECT station_id, local_time::DATE AS obs_date, avg(temp) AS temperature_mean FROM valid_temperatures GROUP BY ALL
