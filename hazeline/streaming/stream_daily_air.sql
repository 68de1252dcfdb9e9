-- Air statistics of the days that have readings.
-- uses: daily_air_stats
FROM daily_air_stats WHERE readings > 0
