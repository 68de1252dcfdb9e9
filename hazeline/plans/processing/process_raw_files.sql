-- The daily table of the downloaded readings, rounded. Unreadable text raises DTYPE-1 instead of MISSING-1.
-- uses: load_raw_files, non_numeric_cells
WITH downloaded AS (
    SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS seq, obs_time AS received_at FROM load_raw_files
), days AS (
    WITH weather_hourly AS (FROM downloaded WHERE dataset = 'weather'),
        air_hourly AS (FROM downloaded WHERE dataset = 'air_quality')
    FROM ${build_daily_table}
), empty_cells AS (
    SELECT
        kept.station_id, local_date AS obs_date,
        list(DISTINCT if(non_numeric_cells.cell_text IS NULL, 'MISSING-1', 'DTYPE-1')) AS causes
    FROM (FROM downloaded QUALIFY seq = min(seq) OVER (PARTITION BY station_id, dataset, obs_time)) AS kept
    JOIN raw_cells USING (file_id, line_no)
    LEFT JOIN non_numeric_cells USING (file_id, line_no, measure_name)
    WHERE value IS NULL
    GROUP BY ALL
)
SELECT
    station_id, obs_date,
    round_even(round(COLUMNS(* EXCLUDE (station_id, obs_date, qa_flags, causes)), 9) * 100, 0) / 100,
    array_to_string(
        list_sort(list_concat([id FOR id IN string_split(qa_flags, '; ') IF id NOT IN ('', 'MISSING-1')], causes)),
        '; '
    ) AS qa_flags
FROM days LEFT JOIN empty_cells USING (station_id, obs_date)
