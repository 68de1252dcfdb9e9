-- The sliding 24-hour windows with enough readings and a mean above 50.
-- uses: valid_pm
SELECT
    station_id,
    to_timestamp((floor(epoch(obs_time) / 3600) - hours_back) * 3600) AS window_start,
    count(*) AS readings,
    avg(pm2_5) AS pm2_5_mean,
    max(pm2_5) AS pm2_5_max
FROM (SELECT *, unnest(range(24)) AS hours_back FROM valid_pm)
GROUP BY ALL
HAVING count(*) >= 18 AND round(avg(pm2_5), 9) > 50
