-- Rule hits per feed and hour of arrival.
-- uses: flagged_readings
WITH checks AS (
    SELECT
        'weather' AS dataset, seq, received_at,
        unnest(['W-NEG-1', 'W-BOUND-1', 'W-BOUND-2', 'W-BOUND-3', 'W-LOGIC-1', 'MISSING-1']) AS rule_id
    FROM weather_hourly
    UNION ALL
    SELECT 'air_quality', seq, received_at, unnest(['AQ-NEG-1', 'AQ-LOGIC-1', 'AQ-LOGIC-2', 'MISSING-1'])
    FROM air_hourly
)
SELECT
    dataset, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, rule_id,
    count(*) AS row_count,
    count(*) FILTER (list_contains(flags, rule_id)) AS hit_count,
    100 * hit_count / row_count AS percentage
FROM checks JOIN flagged_readings USING (dataset, seq)
GROUP BY dataset, hour_start, rule_id
