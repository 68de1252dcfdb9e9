-- The data lines of usable downloads, each accepted or rejected.
-- uses: raw_lines
SELECT
    *,
    fields[coalesce(list_position(header, 'time'), list_position(header, 'date'))] AS time_text,
    CASE
        WHEN regexp_full_match(
            time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
        )
        THEN try_cast(if(length(time_text) = 19, time_text || 'Z', time_text) AS TIMESTAMPTZ)
    END AS obs_time,
    make_timestamp(epoch_us(obs_time)) + INTERVAL 7 HOUR AS local_time,
    CASE WHEN len(fields) > len(header) THEN 'long_line' WHEN obs_time IS NULL THEN 'bad_time' ELSE 'ok' END AS verdict
FROM raw_lines
WHERE usable AND line_no > 1 AND line != ''
