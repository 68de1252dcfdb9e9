-- The range of days with the largest surplus of rain in each station's year, found by trying every range.
-- uses: archive_days
WITH days AS (
    SELECT
        station_id, year(obs_date)::INT AS obs_year, obs_date, pm2_5_mean,
        round(precipitation_sum * 100)::HUGEINT AS rain
    FROM archive_days
    WHERE precipitation_sum IS NOT NULL
), excesses AS (
    SELECT *, rain * count(*) OVER whole - sum(rain) OVER whole AS excess
    FROM days
    WINDOW whole AS (PARTITION BY station_id, obs_year)
    QUALIFY count(*) OVER whole >= 300
), running AS (
    SELECT *, sum(excess) OVER (PARTITION BY station_id, obs_year ORDER BY obs_date) AS surplus FROM excesses
), seasons AS (
    SELECT
        station_id, obs_year, opening.obs_date AS start_date, closing.obs_date AS end_date,
        closing.surplus - opening.surplus + opening.excess AS total
    FROM running AS opening JOIN running AS closing USING (station_id, obs_year)
    WHERE start_date <= end_date AND total > 0
    QUALIFY row_number() OVER (PARTITION BY station_id, obs_year ORDER BY total DESC, end_date, start_date DESC) = 1
), marked AS (
    SELECT *, obs_date BETWEEN start_date AND end_date AS inside FROM seasons JOIN days USING (station_id, obs_year)
)
SELECT
    station_id, obs_year, start_date, end_date,
    count(*) FILTER (inside) AS season_days,
    count(*) FILTER (NOT inside) AS other_days,
    avg(pm2_5_mean) FILTER (inside) AS season_pm2_5,
    avg(pm2_5_mean) FILTER (NOT inside) AS other_pm2_5,
    count(*) FILTER (inside AND pm2_5_mean > 50) AS season_polluted_days,
    count(*) FILTER (NOT inside AND pm2_5_mean > 50) AS other_polluted_days
FROM marked
GROUP BY ALL
