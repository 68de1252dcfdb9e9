"""Incremental refresh of a published daily table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import resolve_job_dir
from hazeline.frames import join_without_broadcast, union_all
from hazeline.functions.localtime import hours_between, local_date, month_start
from hazeline.functions.sql import any_of, to_columns
from hazeline.operators.cleaning import clean_readings
from hazeline.operators.rollups import compute_daily_statistics, merge_days
from hazeline.rules import FEEDS, Feed
from hazeline.schema import DAILY_MEASURES, DAY_KEY, double_columns_ddl
from hazeline.session import map_concurrently
from hazeline.sources.commits import KeyedTable
from hazeline.sources.tables import read_readings

_CHANGE_TOLERANCE = "1e-6"


def _compute_statistics_with_lineage(
    readings: DataFrame, feed: Feed, days: DataFrame | None = None
) -> DataFrame:
    """Compute daily statistics with lineage columns: the input row count (`received`) and max `seq` (`last_seq`)."""
    cleaned = clean_readings(
        readings, feed, ["count(*) AS received", "max(seq) AS last_seq"], days=days
    )
    return compute_daily_statistics(
        cleaned, feed, ["sum(received) AS received", "max(last_seq) AS last_seq"]
    )


class IncrementalDailyTable:
    """An incrementally maintained daily table, stored with each feed's daily statistics before gap filling.

    The statistics track each day's input readings, so only days with new readings are re-aggregated. Gap filling can
    propagate a change to any day of a station, so that much cheaper step is rerun on each affected station's history.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        def open_table(name: str, columns_ddl: str) -> KeyedTable:
            schema = f"station_id BIGINT, obs_date DATE, {columns_ddl}, qa_flags STRING"
            return KeyedTable(
                spark, f"{base_dir}/{name}", schema, DAY_KEY, part=month_start()
            )

        self.spark = spark
        self.daily = open_table(
            "daily", f"outcome STRING, {double_columns_ddl(DAILY_MEASURES)}"
        )
        self.unfilled = {
            feed.dataset: open_table(
                f"{feed.dataset}_days",
                f"received BIGINT, last_seq BIGINT, {double_columns_ddl(feed.daily)}",
            )
            for feed in FEEDS
        }

    def publish(self, load_readings: Callable[[Feed], DataFrame]) -> None:
        """Run the initial load from each feed's readings, unless it has already been committed."""

        def upsert_feed_stats(feed: Feed) -> DataFrame:
            return self.unfilled[feed.dataset].upsert(
                _compute_statistics_with_lineage(load_readings(feed), feed), commit=0
            )

        daily = merge_days(*map_concurrently(self.spark, upsert_feed_stats, FEEDS))
        self.daily.upsert(daily.selectExpr("*", "'published' AS outcome"), commit=0)

    def refresh(self, load_readings: Callable[[Feed], DataFrame]) -> None:
        """Process new readings and upsert the changed days, recording the change type in `outcome`."""
        commit = self.daily.next_commit()
        # Complete an interrupted refresh first. It can't pick up readings that arrived since, so they need a new commit.
        if any(
            stats_table.next_commit() > commit for stats_table in self.unfilled.values()
        ):
            self._take_in(load_readings, commit)
            commit += 1
        self._take_in(load_readings, commit)

    def _take_in(self, load_readings: Callable[[Feed], DataFrame], commit: int) -> None:
        def upsert_feed_stats(feed: Feed) -> DataFrame:
            stats_table = self.unfilled[feed.dataset]
            readings = load_readings(feed).selectExpr(
                "*", f"{local_date()} AS obs_date"
            )
            current_lineage = readings.groupBy(*DAY_KEY).agg(
                *to_columns("count(*) AS received", "max(seq) AS last_seq")
            )
            changed_days = join_without_broadcast(
                current_lineage,
                stats_table.read(before=commit),
                current_lineage.columns,
                "left_anti",
            )
            updated_stats = _compute_statistics_with_lineage(
                readings.drop("obs_date"), feed, changed_days.select(*DAY_KEY)
            )
            return stats_table.upsert(updated_stats, commit).select("station_id")

        affected_stations = union_all(
            map_concurrently(self.spark, upsert_feed_stats, FEEDS)
        ).distinct()

        def read_affected_rows(table: KeyedTable) -> DataFrame:
            return join_without_broadcast(
                table.read(), affected_stations, ["station_id"], "left_semi"
            )

        existing = read_affected_rows(self.daily).selectExpr(
            *DAY_KEY, "struct(*) AS old"
        )
        change_conditions = (
            f"({name} IS NULL) != (old.{name} IS NULL) OR abs({name} - old.{name}) > {_CHANGE_TOLERANCE}"
            for name in DAILY_MEASURES
        )
        changes = (
            merge_days(*map(read_affected_rows, self.unfilled.values()))
            .join(existing.hint("merge"), DAY_KEY, "left")
            .filter(
                any_of(["old IS NULL", "qa_flags != old.qa_flags", *change_conditions])
            )
            .selectExpr("*", "if(old IS NULL, 'inserted', 'updated') AS outcome")
        )
        self.daily.upsert(changes, commit)


def refresh_after_late_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    late_hours: int = 24,
) -> DataFrame:
    """Publish the daily table from on-time readings, refresh it with late-arriving ones, and return the changed days.

    The resulting `daily` table matches a full rebuild. The job is idempotent and safe to restart. A later run with
    the same output directory processes all new readings, late or not, and returns the days changed since the initial
    load.
    """
    is_late = f"{hours_between('obs_time', 'received_at')} > {late_hours}"
    table = IncrementalDailyTable(
        spark, resolve_job_dir(spark, output_dir, "refresh_after_late_readings")
    )
    table.publish(
        lambda feed: read_readings(spark, data_dir, feed).filter(f"NOT {is_late}")
    )
    table.refresh(lambda feed: read_readings(spark, data_dir, feed))
    return table.daily.read().filter("outcome != 'published'")
