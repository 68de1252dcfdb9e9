-- Every weather reading with the rules it breaks.
-- uses: weather_values
SELECT
    seq, station_id, obs_time, temp, prcp, wspd, wdir, pres,
    concat_ws(
        '; ',
        CASE WHEN prcp < 0 OR wspd < 0 THEN 'W-NEG-1' END,
        CASE WHEN pres NOT BETWEEN 950 AND 1050 THEN 'W-BOUND-3' END,
        CASE WHEN temp NOT BETWEEN 0 AND 45 THEN 'W-BOUND-1' END,
        CASE WHEN wdir NOT BETWEEN 0 AND 360 THEN 'W-BOUND-2' END,
        CASE WHEN wspd = 0 AND wdir IS DISTINCT FROM 0 THEN 'W-LOGIC-1' END,
        CASE WHEN temp + prcp + wspd + wdir + pres IS NULL THEN 'MISSING-1' END,
        CASE WHEN copy_no > 1 THEN 'GEN-DUP-1' END
    ) AS qa_flags
FROM weather_values
