-- Each rule's hits per station and dataset.
-- uses: flagged_readings, missing_hours
WITH rules(only_for, rule_id, description) AS (
    VALUES
        ('weather', 'W-NEG-1', 'Rain or wind speed is negative.'),
        ('weather', 'W-BOUND-1', 'Temperature in °C is outside 0 to 45.'),
        ('weather', 'W-BOUND-2', 'Wind direction in degrees is outside 0 to 360.'),
        ('weather', 'W-BOUND-3', 'Pressure in hPa is outside 950 to 1050.'),
        ('weather', 'W-LOGIC-1', 'The direction of still air is not 0.'),
        ('air_quality', 'AQ-NEG-1', 'An air measure is negative.'),
        ('air_quality', 'AQ-LOGIC-1', 'PM2.5 is above PM10, which includes it.'),
        ('air_quality', 'AQ-LOGIC-2', 'The UV index is above 0.1 at night.'),
        (NULL, 'DTYPE-1', 'A measure holds text where a number belongs.'),
        (NULL, 'MISSING-1', 'At least one measure has no value.'),
        (NULL, 'GEN-DUP-1', 'An earlier reading has the same station and time.'),
        (NULL, 'GEN-TZ-1', 'The time is not given in the local offset.'),
        (NULL, 'GEN-GAP-1', 'A full hour of the year has no reading.')
), gaps AS (
    SELECT dataset, station_id, 'GEN-GAP-1' AS rule_id, count(*) AS hours FROM missing_hours GROUP BY ALL
), hits AS (
    SELECT
        station_id, dataset, rule_id, if(only_for IS NULL, 'general', 'specific') AS rule_group, description,
        count(*) FILTER (list_contains(flags, rule_id)) AS flagged,
        count(*) AS received
    FROM flagged_readings JOIN rules ON coalesce(only_for, dataset) = dataset
    GROUP BY ALL
)
SELECT
    station_id, dataset, rule_id, rule_group, description,
    coalesce(hours, flagged) AS hit_count,
    100 * hit_count / received AS percentage
FROM hits LEFT JOIN gaps USING (dataset, station_id, rule_id)
