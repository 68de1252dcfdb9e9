-- One row per counter of a usable impact report. Repeated keys are beyond this statement.
-- uses: report_documents
WITH reports AS (
    FROM report_documents WHERE kind = 'impact' AND document IS NOT NULL
), fixed(label, description, path) AS (
    VALUES
        ('INIT-WEATHER-ROWS', 'Weather rows received', '$.initial_state.weather_rows'),
        ('INIT-AIR-ROWS', 'Air-quality rows received', '$.initial_state.air_quality_rows'),
        ('INIT-WEATHER-NAN', 'Weather cells missing on arrival', '$.initial_state.weather_nan_cells'),
        ('INIT-AIR-NAN', 'Air-quality cells missing on arrival', '$.initial_state.air_quality_nan_cells'),
        ('CLEAN-DUP-WEATHER', 'Repeated weather rows dropped', '$.cleaning_actions.rows_deleted_duplicates.weather'),
        ('CLEAN-DUP-AIR', 'Repeated air-quality rows dropped',
            '$.cleaning_actions.rows_deleted_duplicates.air_quality'),
        ('CLEAN-NULL-WEATHER', 'Net weather cells blanked by rules',
            '$.cleaning_actions.cells_nullified_by_qa.weather'),
        ('CLEAN-NULL-AIR', 'Net air-quality cells blanked by rules',
            '$.cleaning_actions.cells_nullified_by_qa.air_quality'),
        ('FILL-PRECIP-ZERO', 'Daily rain cells filled with 0', '$.fill_actions.precipitation_filled_zero'),
        ('FILL-INTERP-WEATHER', 'Daily weather cells interpolated', '$.fill_actions.cells_interpolated_linear.weather'),
        ('FILL-INTERP-AIR', 'Daily air-quality cells interpolated',
            '$.fill_actions.cells_interpolated_linear.air_quality'),
        ('FINAL-ROWS', 'Rows in the daily table', '$.final_state.total_rows'),
        ('FINAL-NAN', 'Cells still missing in the daily table', '$.final_state.remaining_nan_cells')
), counters AS (
    SELECT
        file_id, label, description,
        if(
            label = 'FILL-INTERP-AIR' AND NOT json_exists(document, path),
            json_extract(document, '$.fill_actions.cells_interpolated_linear.air'),
            json_extract(document, path)
        ) AS value
    FROM reports, fixed
    UNION ALL
    SELECT file_id, 'CLEAN-CORRECT-' || rule, 'Cells corrected by ' || rule, value
    FROM (
        SELECT
            file_id,
            unnest(json_keys(document, '$.cleaning_actions.cells_corrected_by_qa')) AS rule,
            unnest(json_extract(document, '$.cleaning_actions.cells_corrected_by_qa.*')) AS value
        FROM reports
    )
)
SELECT
    file_id, 'IMPACT-' || label AS report_id, run_id, station_id, description,
    CASE
        WHEN value IS NULL THEN 0
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT)
    END AS hit_count
FROM counters JOIN reports USING (file_id)
