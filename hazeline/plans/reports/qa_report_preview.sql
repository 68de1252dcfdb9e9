-- The first 15 lines of each run's merged report.
-- uses: consolidate_qa_reports
SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY report_id, file_id)::INT AS line_no,
    station_id, file_id, report_id, dataset, hit_count, percentage
FROM consolidate_qa_reports
QUALIFY line_no <= 15
