"""Batch job entry points.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write files use a
subdirectory of `output_dir` named after the job, or a new directory under `spark.checkpoint.dir` if none is given.
"""

from hazeline.plans.charts.datasets import (
    chart_datasets,
    month_weekday_heatmap,
    monthly_pm_trend,
    rain_pm_density,
    rain_pm_trend,
    rain_pm_trend_band,
    rainy_vs_polluted_days,
    wind_rose,
)
from hazeline.plans.ingest.completion import fill_air_from_service
from hazeline.plans.ingest.downloads import (
    load_raw_files,
    non_numeric_cells,
    raw_file_audit,
    raw_timezone_check,
    rejected_raw_lines,
)
from hazeline.plans.ingest.extracts import (
    expand_air_responses,
    extract_weather_archive,
    invalid_air_responses,
    point_hourly_weather,
)
from hazeline.plans.ingest.store import merge_files_into_store, upsert_air_responses
from hazeline.plans.models.holidays import (
    holiday_calendar_effects,
    holiday_counterfactual,
    holiday_effect_analysis,
    holiday_placebo_test,
)
from hazeline.plans.models.prediction import (
    pm_next_day_forecast,
    polluted_day_classifier,
)
from hazeline.plans.models.weather import (
    pm_model_cross_validation,
    pm_weather_model,
    pooled_pm_model,
    robust_pm_model,
    weather_normalised_pm,
    weather_regimes,
)
from hazeline.plans.network.nearby import (
    neighbour_gap_fill,
    neighbour_temperature_check,
    point_daily_temperature,
    regional_pollution_events,
    thermometer_shifts,
)
from hazeline.plans.network.provinces import (
    adjusted_province_pm,
    approx_pm_quantiles,
    most_polluted_stations,
    province_monthly_rollup,
)
from hazeline.plans.pollution.daily import (
    health_category_days,
    pollution_episodes,
    rainy_season_pm,
    weather_air_correlations,
)
from hazeline.plans.pollution.hourly import (
    air_with_latest_weather,
    diurnal_profile,
    ozone_8h_peak,
    pollution_rose,
    rain_washout,
    yearly_pm_quantiles,
)
from hazeline.plans.processing.delivered import (
    analyse_delivered_days,
    chart_delivered_days,
    merge_delivered_reports,
)
from hazeline.plans.processing.files import process_raw_files
from hazeline.plans.processing.stages import run_all_stages
from hazeline.plans.processing.years import publish_yearly_outputs
from hazeline.plans.quality.audit import (
    cleaning_bias,
    cleaning_impact_report,
    flag_lineage,
    flagged_review_sample,
    qa_rule_summary,
    station_quality_report,
)
from hazeline.plans.quality.custom import custom_rule_summary, process_with_custom_rules
from hazeline.plans.quality.readings import (
    apply_custom_rules,
    clean_air_readings,
    clean_weather_readings,
    duplicate_conflicts,
    flag_air_readings,
    flag_weather_readings,
    reprocess_with_new_limits,
)
from hazeline.plans.quality.sensors import (
    frequent_fault_values,
    response_station_agreement,
    stuck_sensor_runs,
    temperature_spikes,
)
from hazeline.plans.reports.merged import (
    consolidate_qa_reports,
    flatten_impact_reports,
    flatten_rule_summaries,
    qa_report_preview,
    qa_run_changes,
    skipped_report_files,
)
from hazeline.plans.rollups.archive import fill_archive_gaps, gap_fill_backtest
from hazeline.plans.rollups.refresh import refresh_after_late_readings
from hazeline.plans.rollups.tables import (
    build_daily_table,
    build_monthly_table,
    build_weekly_table,
    daily_air_stats,
    daily_in_report_zone,
    daily_weather_stats,
)

__all__ = [
    "adjusted_province_pm",
    "air_with_latest_weather",
    "analyse_delivered_days",
    "apply_custom_rules",
    "approx_pm_quantiles",
    "build_daily_table",
    "build_monthly_table",
    "build_weekly_table",
    "chart_datasets",
    "chart_delivered_days",
    "clean_air_readings",
    "clean_weather_readings",
    "cleaning_bias",
    "cleaning_impact_report",
    "consolidate_qa_reports",
    "custom_rule_summary",
    "daily_air_stats",
    "daily_in_report_zone",
    "daily_weather_stats",
    "diurnal_profile",
    "duplicate_conflicts",
    "expand_air_responses",
    "extract_weather_archive",
    "fill_air_from_service",
    "fill_archive_gaps",
    "flag_air_readings",
    "flag_lineage",
    "flag_weather_readings",
    "flagged_review_sample",
    "flatten_impact_reports",
    "flatten_rule_summaries",
    "frequent_fault_values",
    "gap_fill_backtest",
    "health_category_days",
    "holiday_calendar_effects",
    "holiday_counterfactual",
    "holiday_effect_analysis",
    "holiday_placebo_test",
    "invalid_air_responses",
    "load_raw_files",
    "merge_delivered_reports",
    "merge_files_into_store",
    "month_weekday_heatmap",
    "monthly_pm_trend",
    "most_polluted_stations",
    "neighbour_gap_fill",
    "neighbour_temperature_check",
    "non_numeric_cells",
    "ozone_8h_peak",
    "pm_model_cross_validation",
    "pm_next_day_forecast",
    "pm_weather_model",
    "point_daily_temperature",
    "point_hourly_weather",
    "polluted_day_classifier",
    "pollution_episodes",
    "pollution_rose",
    "pooled_pm_model",
    "process_raw_files",
    "process_with_custom_rules",
    "province_monthly_rollup",
    "publish_yearly_outputs",
    "qa_report_preview",
    "qa_rule_summary",
    "qa_run_changes",
    "rain_pm_density",
    "rain_pm_trend",
    "rain_pm_trend_band",
    "rain_washout",
    "rainy_season_pm",
    "rainy_vs_polluted_days",
    "raw_file_audit",
    "raw_timezone_check",
    "refresh_after_late_readings",
    "regional_pollution_events",
    "rejected_raw_lines",
    "reprocess_with_new_limits",
    "response_station_agreement",
    "robust_pm_model",
    "run_all_stages",
    "skipped_report_files",
    "station_quality_report",
    "stuck_sensor_runs",
    "temperature_spikes",
    "thermometer_shifts",
    "upsert_air_responses",
    "weather_air_correlations",
    "weather_normalised_pm",
    "weather_regimes",
    "wind_rose",
    "yearly_pm_quantiles",
]
