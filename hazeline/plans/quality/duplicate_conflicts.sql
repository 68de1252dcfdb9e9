-- How the copies of a repeated reading differ.
-- uses: hourly_cells
WITH copies AS (
    SELECT dataset, station_id, obs_time, seq, list(value ORDER BY measure_name) AS version
    FROM hourly_cells
    GROUP BY ALL
), repeated AS (
    SELECT dataset, station_id, obs_time, count(*) AS copies, min(seq) AS kept_seq, count(DISTINCT version) AS versions
    FROM copies
    GROUP BY ALL
    HAVING count(*) > 1
), measures AS (
    SELECT
        dataset, station_id, obs_time, measure_name,
        count(DISTINCT [value]) > 1 AS differs,
        count(value) > 0 AND count(value) FILTER (copy_no = 1) = 0 AS is_lost
    FROM hourly_cells SEMI JOIN repeated USING (dataset, station_id, obs_time)
    GROUP BY ALL
)
SELECT
    repeated.*,
    coalesce(string_agg(measure_name, '; ' ORDER BY measure_name) FILTER (differs), '') AS conflicting,
    count(*) FILTER (is_lost)::INT AS recoverable
FROM repeated JOIN measures USING (dataset, station_id, obs_time)
GROUP BY ALL
