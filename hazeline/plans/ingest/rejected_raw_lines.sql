-- The files and lines that are set aside.
-- uses: judged_lines
SELECT file_id, station_id, dataset, line_no, verdict AS reason, line FROM judged_lines WHERE verdict != 'ok'
UNION ALL
SELECT
    file_id, station_id, dataset, NULL,
    CASE
        WHEN coalesce(csv_text, '') = '' THEN 'empty'
        WHEN measures IS NULL THEN 'unknown_dataset'
        WHEN NOT list_has_any(header, ['time', 'date']) THEN 'no_time_column'
        ELSE 'missing_measure_column'
    END,
    regexp_split_to_array(csv_text, '\r?\n')[1]
FROM raw_files LEFT JOIN (FROM raw_lines WHERE line_no = 1) USING (file_id, station_id, dataset)
WHERE usable IS NOT TRUE
