-- Unbroken spells of polluted days.
-- uses: archive_days
WITH polluted AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY station_id ORDER BY obs_date))::INT AS spell
    FROM archive_days
    WHERE pm2_5_mean > 50
), spells AS (
    SELECT
        station_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count,
        avg(pm2_5_mean) AS pm2_5_mean,
        max(pm2_5_mean) AS peak,
        first(obs_date ORDER BY pm2_5_mean DESC, obs_date) AS peak_date
    FROM polluted
    GROUP BY station_id, spell
)
SELECT spells.*, precipitation_sum AS rain_after
FROM spells LEFT JOIN archive_days ON archive_days.station_id = spells.station_id AND obs_date = end_date + 1
