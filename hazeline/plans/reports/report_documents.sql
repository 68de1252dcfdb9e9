-- Stored report files with their kind and, if it is valid, their JSON.
SELECT
    *,
    string_split(file_path, '/')[-1] AS file_name,
    CASE
        WHEN contains(file_name, 'qa_summary') THEN 'summary'
        WHEN contains(file_name, 'qa_impact_report') THEN 'impact'
    END AS kind,
    try_cast(json_text AS JSON) AS document
FROM report_files
