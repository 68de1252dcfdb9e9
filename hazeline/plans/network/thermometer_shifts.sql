-- The split of each station's days that leaves the least variance in its bias.
-- uses: neighbour_temperature_check
WITH days AS (
    SELECT station_id, obs_date, round(temperature_mean - neighbour_median, 9) AS bias FROM neighbour_temperature_check
), splits AS (
    SELECT
        station_id, shift_date,
        count(*) FILTER (obs_date < shift_date) AS days_before,
        count(*) FILTER (obs_date >= shift_date) AS days_after,
        avg(bias) FILTER (obs_date < shift_date) AS bias_before,
        avg(bias) FILTER (obs_date >= shift_date) AS bias_after,
        1 - (
            days_before * var_pop(bias) FILTER (obs_date < shift_date)
            + days_after * var_pop(bias) FILTER (obs_date >= shift_date)
        ) / (count(*) * var_pop(bias)) AS explained_share
    FROM (SELECT station_id, obs_date AS shift_date FROM days) JOIN days USING (station_id)
    GROUP BY station_id, shift_date
    HAVING days_before >= 3 AND days_after >= 3 AND min(bias) < max(bias)
)
FROM splits
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY round(explained_share, 9) DESC, shift_date) = 1
