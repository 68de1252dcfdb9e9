-- Days per station, month and category of the US Air Quality Index.
-- uses: archive_cells
WITH breakpoints(measure_name, low, high, first, last, category) AS (
    VALUES
        ('pm2_5_mean', 0.0, 9.0, 0, 50, 'good'),
        ('pm2_5_mean', 9.1, 35.4, 51, 100, 'moderate'),
        ('pm2_5_mean', 35.5, 55.4, 101, 150, 'unhealthy_for_sensitive_groups'),
        ('pm2_5_mean', 55.5, 125.4, 151, 200, 'unhealthy'),
        ('pm2_5_mean', 125.5, 225.4, 201, 300, 'very_unhealthy'),
        ('pm2_5_mean', 225.5, 325.4, 301, 500, 'hazardous'),
        ('pm10_mean', 0, 54, 0, 50, 'good'),
        ('pm10_mean', 55, 154, 51, 100, 'moderate'),
        ('pm10_mean', 155, 254, 101, 150, 'unhealthy_for_sensitive_groups'),
        ('pm10_mean', 255, 354, 151, 200, 'unhealthy'),
        ('pm10_mean', 355, 424, 201, 300, 'very_unhealthy'),
        ('pm10_mean', 425, 604, 301, 500, 'hazardous')
), indices AS (
    SELECT station_id, obs_date, category, round(first + (amount - low) * (last - first) / (high - low)) AS aqi
    FROM (SELECT *, floor(round(value * steps, 6)) / steps AS amount
        FROM (SELECT *, if(measure_name = 'pm10_mean', 1, 10) AS steps FROM archive_cells)) AS cells
    ASOF JOIN breakpoints ON breakpoints.measure_name = cells.measure_name AND low::DOUBLE <= amount
)
SELECT
    station_id, date_trunc('month', obs_date)::DATE AS month_start, category,
    count(*) AS day_count,
    max(aqi)::BIGINT AS aqi_max,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY station_id, month_start) AS percentage
FROM (SELECT station_id, obs_date, arg_max(category, aqi) AS category, max(aqi) AS aqi FROM indices GROUP BY ALL)
GROUP BY station_id, month_start, category
