"""Jobs that apply user-defined rules to build rule summaries and the daily table."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import join_without_broadcast, union_all
from hazeline.functions.flags import split_flags, join_sorted_distinct
from hazeline.functions.localtime import LOCAL_ZONE
from hazeline.functions.measures import percentage
from hazeline.functions.sql import to_columns, literal
from hazeline.operators.custom_rules import (
    clean_with_rules,
    describe_rules,
    rule_hits,
    find_unknown_measures,
)
from hazeline.operators.rollups import compute_daily_statistics, merge_days
from hazeline.rules import FEEDS, STANDARD_LIMITS, Feed, Limits, build_feeds
from hazeline.schema import DAILY_MEASURES, DAY_KEY, TABLE_SCHEMAS
from hazeline.session import map_concurrently
from hazeline.sources.exports import write_csv, write_json_texts, write_rollup
from hazeline.sources.json_reports import SUMMARY_NAME
from hazeline.sources.tables import union_feed_results, read_readings, table_path


def _load_validated_rules(
    spark: SparkSession, data_dir: str, rule_table: str, job_dir: str
) -> DataFrame:
    rules = spark.read.schema(TABLE_SCHEMAS["custom_rules"]).parquet(
        table_path(data_dir, rule_table)
    )
    write_csv(find_unknown_measures(rules, FEEDS), f"{job_dir}/unknown_measures")
    return rules


def custom_rule_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule_table: str = "custom_rules",
    rule_set: str = "custom",
) -> DataFrame:
    """Count violations of each user-defined rule per station over all raw rows, including zero counts.

    Writes one JSON summary per station and dataset, named after `rule_set`, to `reports`, in the format that report
    merging reads. Rules that reference an unknown measure are listed in `unknown_measures`.
    """
    job_dir = resolve_job_dir(spark, output_dir, "custom_rule_summary")
    rules = _load_validated_rules(spark, data_dir, rule_table, job_dir)
    row_counts = union_feed_results(
        spark,
        data_dir,
        lambda readings, _: readings.groupBy("station_id").agg(
            *to_columns("count(*) AS row_count")
        ),
    )
    violations = union_feed_results(
        spark, data_dir, lambda readings, feed: rule_hits(readings, rules, feed)
    )
    station_rules = checkpointed(row_counts).join(
        describe_rules(rules, FEEDS), "dataset"
    )
    summary = checkpointed(
        station_rules.join(
            violations.groupBy("station_id", "rule_id").count(),
            ["station_id", "rule_id"],
            "left",
        ).selectExpr(
            "station_id",
            "rule_id",
            "dataset",
            "description",
            "coalesce(count, 0) AS hit_count",
            "row_count",
            f"{percentage('hit_count', 'row_count')} AS percentage",
        )
    )
    report_name_expr = (
        f"concat_ws('_', '{SUMMARY_NAME}', dataset, {literal(rule_set)}) AS report"
    )
    entries_expr = "sort_array(collect_list(struct(rule_id, struct(description, hit_count AS count, percentage))))"
    documents = summary.groupBy("station_id", *to_columns(report_name_expr)).agg(
        *to_columns(f"to_json(map_from_entries({entries_expr})) AS json_text")
    )
    write_json_texts(documents, f"{job_dir}/reports")
    return summary


def process_with_custom_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule_table: str = "custom_rules",
    zone: str = LOCAL_ZONE,
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Build the daily table, applying the flags and repairs of both the standard and the user-defined rules.

    Writes rounded CSV per station to `daily`; the returned values are unrounded. Rules that reference an unknown
    measure are listed in `unknown_measures` and don't affect the other rules.
    """
    job_dir = resolve_job_dir(spark, output_dir, "process_with_custom_rules")
    rules = _load_validated_rules(spark, data_dir, rule_table, job_dir)
    custom_flags_agg = (
        "array_distinct(flatten(collect_set(custom_flags))) AS custom_flags"
    )

    def aggregate_feed(feed: Feed) -> DataFrame:
        return checkpointed(
            compute_daily_statistics(
                clean_with_rules(read_readings(spark, data_dir, feed), rules, feed),
                feed,
                [custom_flags_agg],
            )
        )

    daily_stats = map_concurrently(spark, aggregate_feed, build_feeds(limits, zone))
    custom_flags = (
        union_all(daily_stats)
        .filter("size(custom_flags) > 0")
        .groupBy(*DAY_KEY)
        .agg(*to_columns(custom_flags_agg))
    )
    qa_flags_expr = join_sorted_distinct(
        f"concat({split_flags('qa_flags')}, coalesce(custom_flags, array()))"
    )
    flagged = join_without_broadcast(
        merge_days(*daily_stats), custom_flags, DAY_KEY, "left"
    )
    daily = checkpointed(
        flagged.selectExpr(*DAY_KEY, *DAILY_MEASURES, f"{qa_flags_expr} AS qa_flags")
    )
    write_rollup(daily, job_dir, "daily", zone)
    return daily
