-- Every cell of every day from a station's first archived day to its last, missing ones included.
-- uses: archive_days
WITH calendar AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM archive_days
    GROUP BY station_id
)
FROM (SELECT * EXCLUDE (month_start) FROM calendar LEFT JOIN archive_days USING (station_id, obs_date))
UNPIVOT INCLUDE NULLS (value FOR measure_name IN (COLUMNS(* EXCLUDE (station_id, obs_date))))
