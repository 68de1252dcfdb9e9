-- Every cell of both feeds, missing ones included.
-- uses: weather_values, air_values
SELECT 'weather' AS dataset, *
FROM weather_values UNPIVOT INCLUDE NULLS (value FOR measure_name IN (temp, prcp, wspd, wdir, pres))
UNION ALL
SELECT 'air_quality', *
FROM air_values UNPIVOT INCLUDE NULLS (value FOR measure_name IN (pm10, pm2_5, uv_index, ozone, carbon_monoxide))
