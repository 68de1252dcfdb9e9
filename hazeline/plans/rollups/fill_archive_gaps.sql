-- The archive's filled cells and how each was made.
-- uses: archive_cells
WITH runs AS (
    SELECT *, count(value) OVER (PARTITION BY station_id, measure_name ORDER BY obs_date) AS run FROM archive_cells
), gaps AS (
    SELECT *, min(obs_date) OVER gap - 1 AS day_before, max(obs_date) OVER gap + 1 AS day_after
    FROM runs
    WHERE value IS NULL
    WINDOW gap AS (PARTITION BY station_id, measure_name, run)
), methods AS (
    SELECT
        gaps.*, earlier.value AS value_before, later.value AS value_after,
        CASE
            WHEN gaps.measure_name = 'precipitation_sum' THEN 'zero'
            WHEN earlier.value + later.value IS NOT NULL THEN 'linear'
            WHEN earlier.value IS NOT NULL THEN 'forward'
            WHEN later.value IS NOT NULL THEN 'backward'
        END AS method
    FROM gaps
    LEFT JOIN archive_cells AS earlier
        ON earlier.station_id = gaps.station_id AND earlier.measure_name = gaps.measure_name
        AND earlier.obs_date = day_before
    LEFT JOIN archive_cells AS later
        ON later.station_id = gaps.station_id AND later.measure_name = gaps.measure_name AND later.obs_date = day_after
)
SELECT
    station_id, obs_date, measure_name,
    CASE method
        WHEN 'zero' THEN 0
        WHEN 'forward' THEN value_before
        WHEN 'backward' THEN value_after
        ELSE value_before + (value_after - value_before) * (obs_date - day_before) / (day_after - day_before)
    END AS filled_value,
    method,
    (day_after - day_before - 1)::INT AS gap_days
FROM methods
WHERE method IS NOT NULL
