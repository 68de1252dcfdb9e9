-- The responses whose lists don't fit their axis.
SELECT DISTINCT
    response_id, station_id, fetched_at,
    CASE
        WHEN start_s IS NULL OR end_s IS NULL OR interval_s IS NULL THEN 'incomplete_axis'
        WHEN interval_s <= 0 THEN 'step_not_positive'
        WHEN end_s <= start_s THEN 'end_not_after_start'
        WHEN list_count(lengths) < 5 THEN 'missing_list'
        WHEN list_distinct(lengths) != [ceil((end_s::HUGEINT - start_s) / interval_s)] THEN 'wrong_list_length'
    END AS reason
FROM (SELECT *, [len(pm10), len(pm2_5), len(uv_index), len(ozone), len(carbon_monoxide)] AS lengths FROM air_responses)
WHERE reason IS NOT NULL
