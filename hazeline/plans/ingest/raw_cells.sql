-- The measure cells of accepted lines, as text and as number.
-- uses: judged_lines
SELECT
    file_id, line_no, station_id, dataset, obs_time, local_time, measure_name,
    trim(coalesce(fields[list_position(header, measure_name)], ''), ' ') AS cell_text,
    CASE
        WHEN regexp_full_match(cell_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cell_text AS DOUBLE))
        THEN try_cast(cell_text AS DOUBLE)
    END AS value
FROM (SELECT *, unnest(measures) AS measure_name FROM judged_lines WHERE verdict = 'ok')
