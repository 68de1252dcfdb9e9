"""Tests for the chart datasets."""

from pathlib import Path

from hazeline import plans
from tests.compare import values
from tests.rows import make_archive_row


def test_aqi_index_weights_months_equally(spark, tables):
    days = [
        make_archive_row(day, pm2_5_mean=10)
        for day in ("2024-01-05", "2024-01-06", "2024-01-07")
    ]
    trend_df = plans.monthly_pm_trend(
        spark,
        tables(daily_archive=[*days, make_archive_row("2024-03-01", pm2_5_mean=30)]),
    )
    assert values(trend_df, "month_label", "aqi_index_100") == [
        ("01/2024", 50),
        ("02/2024", None),
        ("03/2024", 150),
    ]


def test_top_speed_class_starts_at_max_speed(spark, tables):
    speeds = enumerate([0.1, 0.19, 0.2, 0.3, 0.59, 0.6], 1)
    days = [
        make_archive_row(
            f"2024-05-0{day}", wind_speed_mean=speed, wind_direction_mean=0
        )
        for day, speed in speeds
    ]
    north_df = plans.wind_rose(spark, tables(daily_archive=days)).filter("sector = 0")
    assert values(north_df, "speed_class", "day_count") == [
        (1, 2),
        (2, 1),
        (3, 1),
        (4, 0),
        (5, 1),
        (6, 1),
    ]


def test_heatmap_supports_localised_weekday_labels(spark, tables):
    labels = ["lun.", "mar.", "mié.", "jue.", "vie.", "sáb.", "dom."]
    data_dir = tables(daily_archive=[make_archive_row("2024-05-04", pm2_5_mean=12)])
    assert plans.month_weekday_heatmap(spark, data_dir, labels).first()["sáb."] == 12


def test_rerun_overwrites_charts_and_preserves_other_files(spark, tables, output_dir):
    user_file = Path(output_dir, "chart_datasets", "notes.txt")
    user_file.parent.mkdir(parents=True)
    user_file.write_text("Kept by a user.")
    for level in (10, 20):
        days = [
            make_archive_row("2024-05-01", pm2_5_mean=level, precipitation_sum=0),
            make_archive_row("2024-05-02", pm2_5_mean=level),
        ]
        plans.chart_datasets(spark, tables(daily_archive=days), output_dir)
    assert values(
        spark.read.parquet(f"{output_dir}/chart_datasets/rain_points"), "pm2_5_mean"
    ) == [20]
    assert values(
        spark.read.parquet(f"{output_dir}/chart_datasets/pm_trend"), "pm2_5_mean"
    ) == [20]
    assert user_file.exists()
