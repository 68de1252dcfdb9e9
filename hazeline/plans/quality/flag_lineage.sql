-- The kept readings behind each flag of a station's month.
-- uses: flagged_readings
SELECT
    station_id, date_trunc('month', obs_date)::DATE AS month_start, dataset, rule_id,
    count(*) AS readings,
    count(DISTINCT obs_date) AS flagged_days,
    min(obs_time) AS first_time,
    max(obs_time) AS last_time,
    arg_min(seq, obs_time) AS first_seq
FROM (
    SELECT *, unnest(flags) AS rule_id, (make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR)::DATE AS obs_date
    FROM flagged_readings
    WHERE NOT list_contains(flags, 'GEN-DUP-1')
)
WHERE rule_id != ''
GROUP BY ALL
