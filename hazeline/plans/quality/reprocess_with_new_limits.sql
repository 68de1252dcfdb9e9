-- Monthly temperature and pressure under the standard limits and under the tighter ones.
-- uses: weather_values
SELECT
    station_id,
    date_trunc('month', local_time)::DATE AS month_start,
    count(*) AS readings,
    count(*) FILTER (temp BETWEEN 0 AND 45 AND temp NOT BETWEEN 18 AND 38) AS temp_blanked,
    count(*) FILTER (pres NOT BETWEEN 980 AND 1040) AS pres_blanked,
    avg(temp) FILTER (temp BETWEEN 0 AND 45) AS temp_mean_old,
    avg(temp) FILTER (temp BETWEEN 18 AND 38) AS temp_mean_new,
    avg(pres) AS pres_mean_old,
    avg(pres) FILTER (pres BETWEEN 980 AND 1040) AS pres_mean_new
FROM weather_values
WHERE copy_no = 1
GROUP BY ALL
