"""Table-backed state for the readings that a stream has processed.

Duplicates must be detected however late they arrive, so no watermark could evict a key from Spark's state store.
State is kept in a table instead. Each batch scans only the affected month partitions and filters to the affected days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hazeline.frames import join_without_broadcast
from hazeline.functions.localtime import local_date, month_start
from hazeline.functions.sql import array_of, literal
from hazeline.schema import DAY_KEY, READING_KEY
from hazeline.sources.commits import AppendTable

_OUT_OF_ORDER_ERROR_SQL = """raise_error(format_string(
    'Files landed out of order: reading %d came after its repeat %d. Replay them in order into a new folder.',
    seq, admitted_seq))"""


def _get_distinct_days(
    readings: DataFrame, keys: Sequence[str], shifts: Sequence[int]
) -> DataFrame:
    shifted_dates = array_of(f"date_add({local_date()}, {shift})" for shift in shifts)
    return readings.selectExpr(
        *keys, f"explode({shifted_dates}) AS obs_date"
    ).distinct()


def get_station_days(readings: DataFrame, shifts: Sequence[int] = (0,)) -> DataFrame:
    """Return the distinct station and local date pairs in `readings`, shifted by each day offset in `shifts`."""
    return _get_distinct_days(readings, ["station_id"], shifts)


class _DaySortedTable(AppendTable):
    """Append-only table that sorts by date on compaction, so date filters can skip most row groups."""

    def _condensed(self, df: DataFrame, whole_part: bool) -> DataFrame:
        return df.orderBy("obs_date", *READING_KEY)


class ReadingHistory:
    """Append-only store of readings, written per batch. `columns` is the DDL for columns besides station and time."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        schema = f"station_id BIGINT, obs_time TIMESTAMP, {columns}, obs_date DATE"
        self.table = _DaySortedTable(spark, path, schema, part=month_start())

    def _earlier(
        self, readings: DataFrame, batch_id: int, shifts: Sequence[int]
    ) -> DataFrame:
        # Safe to collect: there is at most one row per calendar day. Date literals prune files, row groups and pages.
        date_literals = (
            [
                literal(day)
                for (day,) in _get_distinct_days(readings, [], shifts).collect()
            ]
            if batch_id
            else []
        )
        dates_sql = ", ".join(date_literals) or "date(NULL)"
        dates_df = self.table.spark.sql(
            f"SELECT explode(array({dates_sql})) AS obs_date"
        )
        return self.table.read(batch_id, dates_df).filter(f"obs_date IN ({dates_sql})")

    def read(self) -> DataFrame:
        """Return all stored readings."""
        return self.table.read().drop("obs_date")

    def around(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows stored before `batch_id` on the same local dates as `readings`, across all stations."""
        return self._earlier(readings, batch_id, (0,)).drop("obs_date")

    def whole_days(
        self, new_df: DataFrame, batch_id: int, shifts: Sequence[int] = (0,)
    ) -> DataFrame:
        """Union a batch's stored readings with all earlier readings for the keys from `get_station_days`."""
        previous_df = join_without_broadcast(
            self._earlier(new_df, batch_id, shifts),
            get_station_days(new_df, shifts),
            DAY_KEY,
            "left_semi",
        )
        return new_df.unionByName(previous_df.drop("obs_date"))

    def append(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's readings and return them as stored."""
        return self.table.append(
            readings.selectExpr("*", f"{local_date()} AS obs_date"), batch_id
        ).drop("obs_date")

    def unseen(self, deduplicated_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the readings not stored by an earlier batch. The input must be unique by station and time.

        Deduplication keeps the lowest `seq`, so the batch fails if a lower `seq` arrives after a higher one has
        already been emitted.
        """
        seen_df = self.around(deduplicated_df, batch_id).selectExpr(
            *READING_KEY, "seq AS admitted_seq"
        )
        is_new = (
            f"if(seq < admitted_seq, {_OUT_OF_ORDER_ERROR_SQL}, admitted_seq IS NULL)"
        )
        return (
            join_without_broadcast(deduplicated_df, seen_df, READING_KEY, "left")
            .filter(is_new)
            .drop("admitted_seq")
        )

    def admit(self, deduplicated_df: DataFrame, batch_id: int) -> DataFrame:
        """Append only the `unseen` readings and return them as stored."""
        return self.append(self.unseen(deduplicated_df, batch_id), batch_id)
