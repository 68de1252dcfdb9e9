-- The report files that give no rows.
-- uses: report_documents
SELECT
    file_id, run_id, station_id, written_at, file_path,
    CASE
        WHEN kind IS NULL THEN 'unknown_name'
        WHEN coalesce(json_text, '') = '' THEN 'empty'
        WHEN document IS NULL THEN 'malformed'
        WHEN kind = 'impact' THEN NULL
        WHEN json_type(document) != 'OBJECT' OR NOT list_has_all(['OBJECT'], json_type(document, '$.*'))
            THEN 'wrong_shape'
    END AS reason
FROM report_documents
WHERE reason IS NOT NULL
