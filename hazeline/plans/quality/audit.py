"""Reports on quality rule violations and the impact of cleaning on the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.frames import get_shuffle_partitions, union_all
from hazeline.functions.flags import split_flags
from hazeline.functions.localtime import (
    REPORT_YEAR,
    local_date,
    local_month,
    month_start,
)
from hazeline.functions.measures import is_polluted
from hazeline.functions.sql import to_columns
from hazeline.operators.audit import (
    audit_by_day,
    audit_by_station,
    replace_quantiles_with_means,
    impact_table,
    rule_summary,
)
from hazeline.operators.cleaning import clean_readings, flag_readings, repair_expr
from hazeline.operators.repeats import deduplicate
from hazeline.operators.rollups import merge_days
from hazeline.plans.reports.merged import MERGED_COLUMNS
from hazeline.rules import AIR, FEEDS, Feed
from hazeline.schema import READING_KEY
from hazeline.session import map_concurrently
from hazeline.sources.exports import write_partitioned_csv, write_json_reports
from hazeline.sources.json_reports import (
    build_impact_documents,
    unpivot_impact,
    build_summary_documents,
)
from hazeline.sources.tables import union_feed_results, read_readings


def _explode_flags(readings: DataFrame) -> DataFrame:
    flagged = readings.filter("flag_bits != 0")
    return flagged.selectExpr(
        "seq", *READING_KEY, f"explode({split_flags('qa_flags')}) AS rule_id"
    )


def _audit_feeds(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> list[DataFrame]:
    def audit_feed(feed: Feed) -> DataFrame:
        return checkpointed(
            audit_by_day(
                read_readings(spark, data_dir, feed),
                replace_quantiles_with_means(feed),
                year,
            )
        )

    return map_concurrently(spark, audit_feed, FEEDS)


def build_audit_documents(
    daily_audits: Sequence[DataFrame],
    daily: DataFrame,
    feeds: Sequence[Feed],
    year: int,
) -> DataFrame:
    """Build each station's rule summaries and impact report from the feeds' daily audits and the merged daily table."""
    summary = union_all(
        rule_summary(audit, feed, year) for audit, feed in zip(daily_audits, feeds)
    )
    return union_all(
        [
            build_summary_documents(summary, feeds),
            build_impact_documents(impact_table(*daily_audits, daily)),
        ]
    )


def qa_rule_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Run all 13 quality rules over both feeds and count violations per rule and station, including zero counts.

    Writes one JSON report per station, dataset and rule group to `reports`.
    """
    summary = checkpointed(
        union_all(
            rule_summary(
                audit_by_station(read_readings(spark, data_dir, feed), feed, year),
                feed,
                year,
            )
            for feed in FEEDS
        )
    )
    job_dir = resolve_job_dir(spark, output_dir, "qa_rule_summary")
    write_json_reports(build_summary_documents(summary, FEEDS), f"{job_dir}/reports")
    return summary


def cleaning_impact_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows dropped and the cells nulled, corrected, imputed or still missing after cleaning, per station.

    Writes one nested JSON report per station to `reports`.
    """
    daily_audits = _audit_feeds(spark, data_dir)
    impact = checkpointed(impact_table(*daily_audits, merge_days(*daily_audits)))
    write_json_reports(
        build_impact_documents(impact),
        f"{resolve_job_dir(spark, output_dir, 'cleaning_impact_report')}/reports",
    )
    return impact


def station_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Build a merged report of rule violation counts and impact counters for each station in the hourly tables.

    Both sections are computed in one pass over the readings. Writes CSV per station, sorted by id, to `merged`.
    """
    daily_audits = _audit_feeds(spark, data_dir, year)
    summaries = (
        rule_summary(audit, feed, year) for audit, feed in zip(daily_audits, FEEDS)
    )
    sections = [
        union_all(summaries).withColumnRenamed("rule_id", "report_id"),
        unpivot_impact(impact_table(*daily_audits, merge_days(*daily_audits))),
    ]
    merged = checkpointed(
        union_all(sections).select(
            "station_id",
            "report_id",
            "dataset",
            "description",
            "hit_count",
            "percentage",
        )
    )
    job_dir = resolve_job_dir(spark, output_dir, "station_quality_report")
    write_partitioned_csv(
        merged,
        f"{job_dir}/merged",
        "station_id",
        ["report_id", "dataset"],
        MERGED_COLUMNS,
    )
    return merged


def flag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the deduplicated readings that triggered each flag, per station and month."""
    flags = union_feed_results(
        spark,
        data_dir,
        lambda readings, feed: _explode_flags(clean_readings(readings, feed)),
    )
    return flags.groupBy(
        "station_id",
        *to_columns(f"{local_month()} AS month_start"),
        "dataset",
        "rule_id",
    ).agg(
        *to_columns(
            "count(*) AS readings",
            f"bigint(bit_count(bit_or(shiftleft(1L, day({local_date()}))))) AS flagged_days",
            "min(obs_time) AS first_time",
            "max(obs_time) AS last_time",
            "min_by(seq, obs_time) AS first_seq",
        )
    )


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's monthly PM2.5 and polluted days before and after cleaning, without filling gaps."""
    values = read_readings(spark, data_dir, AIR).selectExpr(
        *READING_KEY, "seq", "pm2_5", f"{repair_expr('pm2_5', AIR.rules)} AS valid"
    )
    deduplicated = deduplicate(
        values, tallies=["sum(pm2_5) AS raw_total", "count(pm2_5) AS raw_values"]
    )
    daily_stats = deduplicated.groupBy(
        "station_id", *to_columns(f"{local_date()} AS obs_date")
    ).agg(
        *to_columns(
            "sum(raw_values) AS raw_values",
            "count(valid) AS valid_values",
            "try_divide(sum(raw_total), sum(raw_values)) AS raw_mean",
            "avg(valid) AS valid_mean",
        )
    )
    prefixes = ("raw", "valid")
    monthly_stats = daily_stats.groupBy(
        "station_id", *to_columns(f"{month_start()} AS month_start")
    ).agg(
        *to_columns(
            *(f"sum({prefix}_values) AS {prefix}_values" for prefix in prefixes),
            *(f"avg({prefix}_mean) AS {prefix}_mean" for prefix in prefixes),
            *(
                f"count_if({is_polluted(f'{prefix}_mean')}) AS {prefix}_polluted_days"
                for prefix in prefixes
            ),
        )
    )
    return monthly_stats.filter("raw_values > 0")


def flagged_review_sample(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of flagged readings, stratified by rule, for manual review.

    Selects the readings with the lowest hash of `seq`, so the sample is independent of row order. To avoid skew, each
    rule's readings are first salted across the shuffle partitions, and only the top `size` per salt are ranked overall.
    """
    flags = checkpointed(
        union_feed_results(
            spark,
            data_dir,
            lambda readings, feed: _explode_flags(flag_readings(readings, feed)),
        )
    )
    population_sizes = flags.groupBy("dataset", "rule_id").agg(
        *to_columns("count(*) AS population")
    )
    rule_partition = "PARTITION BY dataset, rule_id"
    sample_hash = f"xxhash64({seed}, dataset, rule_id, seq)"
    salted_partition = (
        f"{rule_partition}, pmod(xxhash64(seq), {get_shuffle_partitions(flags)})"
    )
    return (
        flags.selectExpr(
            "*",
            f"row_number() OVER ({salted_partition} ORDER BY {sample_hash}, seq) AS heat_place",
        )
        .filter(f"heat_place <= {size}")
        .selectExpr(
            "*",
            f"row_number() OVER ({rule_partition} ORDER BY {sample_hash}, seq) AS place",
        )
        .filter(f"place <= {size}")
        .selectExpr(
            "*", f"row_number() OVER ({rule_partition} ORDER BY seq) AS draw_no"
        )
        .join(population_sizes, ["dataset", "rule_id"])
        .select("dataset", "rule_id", "draw_no", "population", "seq", *READING_KEY)
    )
