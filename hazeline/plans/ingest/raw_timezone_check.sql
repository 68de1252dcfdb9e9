-- The offsets in which accepted times are written.
-- uses: judged_lines
SELECT
    station_id, dataset,
    if(length(time_text) = 19, 'none', time_text[20:]) AS offset_text,
    count(*) AS line_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY station_id, dataset) AS percentage,
    offset_text != '+07:00' AS flagged,
    count(*) FILTER (time_text[:10] != strftime(local_time, '%Y-%m-%d')) AS shifted_lines
FROM judged_lines
WHERE verdict = 'ok'
GROUP BY station_id, dataset, offset_text
