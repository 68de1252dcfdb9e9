-- The values that make up at least 5% of a measure's faults.
-- uses: hourly_cells
SELECT
    measure_name, value AS fault_value, count(*) AS occurrences,
    (sum(count(*)) OVER (PARTITION BY measure_name))::BIGINT AS fault_total
FROM hourly_cells
WHERE CASE measure_name
    WHEN 'temp' THEN value NOT BETWEEN 0 AND 45
    WHEN 'wdir' THEN value NOT BETWEEN 0 AND 360
    WHEN 'pres' THEN value NOT BETWEEN 950 AND 1050
    ELSE value < 0
END
GROUP BY measure_name, value
QUALIFY occurrences * 20 >= fault_total
