-- Cells that hold neither a number nor one of the missing-value tokens.
-- uses: raw_cells
SELECT file_id, line_no, measure_name, station_id, obs_time, cell_text
FROM raw_cells
WHERE value IS NULL AND cell_text NOT IN (
    '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
    '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
)
