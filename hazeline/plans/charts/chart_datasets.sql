-- The numbers of all five charts.
-- uses: monthly_pm_trend, rainy_vs_polluted_days, month_weekday_heatmap, rain_pm_trend, wind_rose
SELECT station_id, 'pm_trend' AS chart, month_label AS x_label, series, plotted
FROM monthly_pm_trend UNPIVOT INCLUDE NULLS (plotted FOR series IN (pm2_5_mean, aqi_index_100))
UNION ALL
SELECT station_id, 'day_counts', month_label, series, plotted
FROM rainy_vs_polluted_days UNPIVOT INCLUDE NULLS (plotted FOR series IN (rainy_days_count, polluted_days_count))
UNION ALL
SELECT station_id, 'heatmap', month_no::VARCHAR, series, plotted
FROM month_weekday_heatmap UNPIVOT INCLUDE NULLS (plotted FOR series IN (mon, tue, wed, thu, fri, sat, sun))
UNION ALL
SELECT station_id, 'rain_trend', 'line', series, plotted
FROM rain_pm_trend UNPIVOT INCLUDE NULLS (plotted FOR series IN (slope, intercept))
UNION ALL
SELECT station_id, 'wind_rose', sector::VARCHAR, speed_class::VARCHAR, percentage FROM wind_rose
