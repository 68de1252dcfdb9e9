-- The archived days with PM2.5, and where their stations are.
-- uses: archive_days
SELECT
    archive_days.*, station_name,
    coalesce(province, 'unknown') AS province,
    coalesce(city_id::VARCHAR, 'unknown') AS city
FROM archive_days LEFT JOIN stations USING (station_id)
WHERE pm2_5_mean IS NOT NULL
