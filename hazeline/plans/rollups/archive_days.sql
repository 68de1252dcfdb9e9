-- The archive without copies, NaN as null.
SELECT DISTINCT
    station_id, obs_date,
    date_trunc('month', obs_date)::DATE AS month_start,
    CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (station_id, obs_date, qa_flags))) THEN
        COLUMNS(* EXCLUDE (station_id, obs_date, qa_flags))
    END
FROM daily_archive
