-- Every line of every download with its fields, and whether the file's header is usable.
WITH numbered AS (
    SELECT file_id, station_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines FROM raw_files)
), split AS (
    SELECT
        *,
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
        ) AS fields
    FROM numbered
)
SELECT
    split.*,
    headers.fields AS header,
    CASE split.dataset
        WHEN 'weather' THEN ['temp', 'prcp', 'wspd', 'wdir', 'pres']
        WHEN 'air_quality' THEN ['pm10', 'pm2_5', 'uv_index', 'ozone', 'carbon_monoxide']
    END AS measures,
    coalesce(list_has_all(header, measures) AND list_has_any(header, ['time', 'date']), false) AS usable
FROM split JOIN split AS headers ON headers.file_id = split.file_id AND headers.line_no = 1
