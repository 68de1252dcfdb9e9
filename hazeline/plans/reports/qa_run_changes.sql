-- Each station's rule counts in its last two runs.
-- uses: flatten_rule_summaries
WITH counts AS (
    SELECT station_id, run_id, report_id, sum(coalesce(hit_count, 0))::BIGINT AS hits, max(written_at) AS written_at
    FROM flatten_rule_summaries JOIN report_files USING (file_id, run_id, station_id)
    GROUP BY ALL
), last_two AS (
    SELECT station_id, list(run_id ORDER BY run_time, run_id)[-2:] AS runs
    FROM (SELECT station_id, run_id, max(written_at) AS run_time FROM counts GROUP BY ALL)
    GROUP BY station_id
    HAVING count(*) >= 2
)
SELECT
    station_id, report_id, runs[1] AS previous_run, runs[2] AS latest_run,
    max(hits) FILTER (run_id = runs[1]) AS previous_count,
    max(hits) FILTER (run_id = runs[2]) AS latest_count,
    CASE
        WHEN previous_count IS NULL THEN 'new'
        WHEN latest_count IS NULL THEN 'gone'
        ELSE ['down', 'same', 'up'][2 + sign(latest_count - previous_count)]
    END AS trend
FROM counts JOIN last_two USING (station_id)
WHERE list_contains(runs, run_id)
GROUP BY station_id, report_id, runs
