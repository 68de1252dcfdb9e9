-- The ledger of accepted lines per station, dataset and day.
-- uses: judged_lines
SELECT
    station_id, dataset, local_time::DATE AS obs_date,
    count(DISTINCT file_id) AS file_count,
    count(*) AS line_count,
    count(DISTINCT obs_time) AS reading_count,
    min(obs_time) AS first_time,
    max(obs_time) AS last_time
FROM judged_lines
WHERE verdict = 'ok'
GROUP BY ALL
