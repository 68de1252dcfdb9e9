"""Tests for user-defined rules in QA summaries and the daily table."""

from hazeline import plans
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_frames_equal, run_reference_query, values
from tests.rows import air, read_csv_rows, weather


def test_summary_counts_hits_per_rule_and_station(spark, any_dir):
    assert_frames_equal(
        plans.custom_rule_summary(spark, any_dir).drop("description"),
        run_reference_query("custom_rule_counts", any_dir),
    )


def test_report_merge_reads_custom_rule_summaries(spark, tables, output_dir):
    rules = [
        {
            "rule_id": "nóng",
            "measure_name": "temp",
            "max_value": 30,
            "hour_from": 22,
            "hour_to": 1,
        },
        {"rule_id": "damp", "measure_name": "humidity"},
    ]
    readings = [weather(f"2024-05-01 0{hour}:00", temp=31) for hour in (1, 2)]
    data_dir = tables(custom_rules=rules, weather_hourly=readings, air_hourly=[])
    plans.custom_rule_summary(spark, data_dir, output_dir, rule_set="site")
    merged_df = plans.merge_delivered_reports(
        spark, f"{output_dir}/custom_rule_summary/reports", output_dir
    )
    expected = [(1, "weather", "nóng", "temp is above 30.0 from 22:00 to 1:59.", 1, 50)]
    assert (
        values(
            merged_df,
            "station_id",
            "dataset",
            "report_id",
            "description",
            "hit_count",
            "percentage",
        )
        == expected
    )
    assert [
        row["rule_id"]
        for row in read_csv_rows(output_dir, "custom_rule_summary/unknown_measures")
    ] == ["damp"]


def test_empty_rule_set_produces_standard_daily_table(spark, tables):
    data_dir = tables(**generate_edge_case_tables() | {"custom_rules": []})
    assert_frames_equal(
        plans.process_with_custom_rules(spark, data_dir),
        run_reference_query("build_daily_table", data_dir),
    )


def test_daily_table_applies_remedies_and_supports_many_flags(
    spark, tables, output_dir
):
    rules = [
        {"rule_id": "hot", "measure_name": "temp", "max_value": 40, "remedy": "zero"},
        {"rule_id": "East", "measure_name": "wdir", "max_value": 10, "remedy": "blank"},
        {"rule_id": "low", "measure_name": "pres", "min_value": 990, "remedy": "Blank"},
        *(
            {"rule_id": f"z{i:02}", "measure_name": "ozone", "max_measure": "pm2_5"}
            for i in range(70)
        ),
    ]
    readings = [
        weather("2024-05-01 10:00", temp=99, wspd=0, pres=980),
        weather("2024-05-01 11:00", temp=40),
    ]
    readings += [weather("2024-05-01 11:00", temp=41)]
    data_dir = tables(
        custom_rules=rules,
        weather_hourly=readings,
        air_hourly=[air("2024-05-01 10:00")],
    )
    daily_df = plans.process_with_custom_rules(spark, data_dir, output_dir)
    expected_flags = "; ".join(
        [
            "East",
            "W-BOUND-1",
            "W-LOGIC-1",
            "hot",
            "low",
            *(f"z{i:02}" for i in range(70)),
        ]
    )
    assert values(
        daily_df, "temperature_mean", "wind_direction_mean", "air_pressure", "qa_flags"
    ) == [(20, 0, 990, expected_flags)]
    assert (
        read_csv_rows(output_dir, "process_with_custom_rules/daily/station_id=1")[0][
            "qa_flags"
        ]
        == expected_flags
    )
