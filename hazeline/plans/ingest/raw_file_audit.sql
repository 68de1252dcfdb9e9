-- What each download holds.
-- uses: judged_lines
WITH contents AS (
    SELECT
        file_id,
        count(*) FILTER (verdict = 'ok') AS accepted_lines,
        count(*) FILTER (verdict = 'long_line') AS long_lines,
        count(*) FILTER (verdict = 'bad_time') AS bad_time_lines,
        accepted_lines - count(DISTINCT obs_time) FILTER (verdict = 'ok') AS repeated_times,
        min(obs_time) FILTER (verdict = 'ok') AS first_time,
        max(obs_time) FILTER (verdict = 'ok') AS last_time
    FROM raw_files LEFT JOIN judged_lines USING (file_id)
    GROUP BY file_id
)
SELECT
    file_id, station_id, dataset,
    CASE
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN file_id NOT IN (SELECT file_id FROM raw_lines WHERE usable) THEN 'bad_header'
        WHEN accepted_lines = 0 THEN 'no_rows'
        ELSE 'ok'
    END AS status,
    contents.* EXCLUDE (file_id),
    if(accepted_lines > 0, nullif(min(file_id) OVER (PARTITION BY station_id, dataset, csv_text), file_id), NULL)
        AS copy_of
FROM raw_files JOIN contents USING (file_id)
