-- How often each of a user's own rules fires at each station of its dataset.
-- uses: hourly_cells, apply_custom_rules
SELECT
    cell.station_id, rule_id, cell.dataset,
    count(*) FILTER (list_contains(string_split(rule_ids, '; '), rule_id)) AS hit_count,
    count(*) AS row_count,
    100 * hit_count / row_count AS percentage
FROM hourly_cells AS cell
JOIN custom_rules USING (measure_name)
LEFT JOIN apply_custom_rules USING (dataset, seq, measure_name)
GROUP BY 1, 2, 3
