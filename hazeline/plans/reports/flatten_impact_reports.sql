-- The counters of the impact reports.
-- uses: impact_counters
SELECT * EXCLUDE (description) FROM impact_counters
