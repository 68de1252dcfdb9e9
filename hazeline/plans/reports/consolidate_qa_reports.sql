-- All rows of all usable report files.
-- uses: flatten_rule_summaries, impact_counters
SELECT
    file_id, report_id, run_id, station_id, kind,
    CASE
        WHEN kind = 'impact' THEN NULL
        WHEN contains(file_name, 'weather') THEN 'weather'
        WHEN contains(file_name, 'air_quality') THEN 'air_quality'
    END AS dataset,
    description, hit_count, percentage
FROM (FROM flatten_rule_summaries UNION ALL BY NAME FROM impact_counters)
JOIN report_documents USING (file_id, run_id, station_id)
