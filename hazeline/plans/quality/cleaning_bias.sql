-- Monthly PM2.5 from all values and from the valid ones.
-- uses: air_values, valid_pm
WITH raw AS (
    SELECT station_id, local_time::DATE AS obs_date, count(*) AS n, avg(pm2_5) AS mean
    FROM air_values WHERE pm2_5 IS NOT NULL GROUP BY ALL
), kept AS (
    SELECT station_id, local_time::DATE AS obs_date, count(*) AS n, avg(pm2_5) AS mean FROM valid_pm GROUP BY ALL
)
SELECT
    station_id,
    date_trunc('month', obs_date)::DATE AS month_start,
    sum(raw.n)::BIGINT AS raw_values,
    coalesce(sum(kept.n), 0)::BIGINT AS valid_values,
    avg(raw.mean) AS raw_mean,
    avg(kept.mean) AS valid_mean,
    count(*) FILTER (round(raw.mean, 9) > 50) AS raw_polluted_days,
    count(*) FILTER (round(kept.mean, 9) > 50) AS valid_polluted_days
FROM raw LEFT JOIN kept USING (station_id, obs_date)
GROUP BY ALL
