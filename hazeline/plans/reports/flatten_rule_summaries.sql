-- One row per entry of a usable rule summary. Repeated keys are beyond this statement.
-- uses: report_documents, skipped_report_files
SELECT
    file_id, report_id, run_id, station_id,
    CASE coalesce(json_type(entry, '$.description'), 'absent')
        WHEN 'absent' THEN 'N/A'
        WHEN 'VARCHAR' THEN entry ->> '$.description'
    END AS description,
    CASE
        WHEN json_type(entry, '$.count') IS NULL THEN 0
        WHEN json_type(entry, '$.count') IN ('BIGINT', 'UBIGINT') THEN try_cast(entry ->> '$.count' AS BIGINT)
    END AS hit_count,
    CASE
        WHEN json_type(entry, '$.percentage') IS NULL THEN 0
        WHEN json_type(entry, '$.percentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (entry ->> '$.percentage')::DOUBLE
    END AS percentage
FROM (
    SELECT *, unnest(json_keys(document)) AS report_id, unnest(json_extract(document, '$.*')) AS entry
    FROM report_documents ANTI JOIN skipped_report_files USING (file_id)
    WHERE kind = 'summary'
)
