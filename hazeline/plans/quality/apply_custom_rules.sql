-- The cells that break a user's own rule, before and after remedy.
-- uses: hourly_cells
SELECT
    cell.dataset, cell.seq, cell.measure_name, cell.station_id, cell.obs_time,
    string_agg(rule_id, '; ' ORDER BY rule_id) AS rule_ids,
    any_value(cell.value) AS old_value,
    CASE WHEN bool_or(remedy = 'zero') THEN 0 WHEN bool_or(remedy = 'blank') THEN NULL ELSE old_value END AS new_value
FROM hourly_cells AS cell
JOIN custom_rules USING (measure_name)
LEFT JOIN hourly_cells AS other
    ON (other.dataset, other.seq, other.measure_name) = (cell.dataset, cell.seq, max_measure)
WHERE (cell.value < min_value AND NOT isnan(min_value) OR cell.value > max_value OR cell.value > other.value)
    AND CASE
        WHEN hour_from <= hour_to THEN hour(cell.local_time) BETWEEN hour_from AND hour_to
        WHEN hour_from > hour_to THEN hour(cell.local_time) >= hour_from OR hour(cell.local_time) <= hour_to
        ELSE true
    END
GROUP BY 1, 2, 3, 4, 5
