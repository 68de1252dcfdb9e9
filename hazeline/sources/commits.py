"""Versioned Parquet tables with numbered commits, used by merges and streaming jobs."""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from hazeline.folders import escape_glob, glob_paths, read_text_file, write_text_file
from hazeline.frames import join_without_broadcast
from hazeline.functions.sql import any_of
from hazeline.sources.exports import overwrite_writer

log = logging.getLogger(__name__)

SINGLE_PARTITION = "0"


class AppendTable:
    """An append-only table with one `commit=<n>` directory per commit, numbered from 0 and partitioned by `part`.

    `part` is a low-cardinality partition expression, usually the row's month. A commit becomes visible once its
    `_SUCCESS` file holds a manifest of every partition's directories as of that commit. Partial writes are therefore
    invisible and overwritten on retry, and replaying a completed commit is a no-op. Assumes a single writer.

    Compaction is tiered: every `fan_in` directories of a partition at the same level are merged into one under
    `_merged`. Both read and write amplification are thus logarithmic in the number of commits to that partition.
    """

    fan_in = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: str = SINGLE_PARTITION,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.part = f"string({part}) AS part"

    def _listing(self, commit: int) -> dict[str, list[list]] | None:
        """Return each partition's [directory, compaction level] pairs, oldest first, or None if not committed."""
        try:
            return json.loads(
                read_text_file(self.spark, f"{self.path}/commit={commit}/_SUCCESS")
                or ""
            )
        except json.JSONDecodeError:
            return None

    def _before(self, commit: int | None) -> dict[str, list[list]]:
        previous_commit = (self.next_commit() if commit is None else commit) - 1
        manifest = self._listing(previous_commit) if previous_commit >= 0 else {}
        if manifest is None:
            raise FileNotFoundError(
                f"Commit {previous_commit} of {self.path} is absent or unfinished"
            )
        return manifest

    def next_commit(self) -> int:
        """Return the number after the last completed commit, using binary search to avoid listing all commits."""
        upper_bound = 1
        while self._listing(upper_bound) is not None:
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda commit: self._listing(commit) is None
        )

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit_no", LongType())])
        paths = [f"{escape_glob(self.path)}/{folder}" for folder in folders]
        if not paths:
            # limit(0) marks the relation as empty, so the optimizer prunes joins and unions with it from the plan.
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the stored row versions with their `commit_no`. Takes the same arguments as `read`."""
        manifest = self._before(before)
        partitions = manifest
        if manifest and near is not None:
            partitions = [
                part for (part,) in near.selectExpr(self.part).distinct().collect()
            ]
        return self._scan(
            folder for part in partitions for folder, _ in manifest.get(part, [])
        )

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding commit `before`, pruned to `near`'s partitions if given."""
        return self.versions(before, near).drop("commit_no")

    def _condensed(self, versions_df: DataFrame, whole_part: bool) -> DataFrame:
        return versions_df.hint("rebalance")

    def append(self, df: DataFrame, commit: int) -> DataFrame:
        """Append rows as `commit` unless it has already completed, and return that commit's stored rows."""
        commit_dir = f"commit={commit}"
        if self._listing(commit) is None:
            manifest = self._before(commit)
            commit_df = df.selectExpr(
                *self.schema.names, f"{commit}L AS commit_no", self.part
            )
            overwrite_writer(commit_df).partitionBy("part").parquet(
                f"{self.path}/{commit_dir}"
            )
            for partition_path in glob_paths(
                self.spark, f"{escape_glob(self.path)}/{commit_dir}/part=*"
            ):
                part = partition_path.rpartition("=")[2]
                folders, to_compact, level = (
                    manifest.setdefault(part, []),
                    [f"{commit_dir}/part={part}"],
                    0,
                )
                while [
                    folder_level for _, folder_level in folders[1 - self.fan_in :]
                ] == [level] * (self.fan_in - 1):
                    to_compact += [folders.pop()[0] for _ in range(self.fan_in - 1)]
                    level += 1
                target = f"_merged/{to_compact[0]}" if level else to_compact[0]
                if level:
                    overwrite_writer(
                        self._condensed(self._scan(to_compact), not folders)
                    ).parquet(f"{self.path}/{target}")
                folders.append([target, level])
            write_text_file(
                self.spark, f"{self.path}/{commit_dir}/_SUCCESS", json.dumps(manifest)
            )
            log.info("Finished commit %d of %s", commit, self.path)
        return self._scan([commit_dir]).drop("commit_no")


class KeyedTable(AppendTable):
    """A table with one row per key, whose commits hold only upserts and tombstones. The key determines the partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        part: str = SINGLE_PARTITION,
    ):
        super().__init__(spark, path, f"{schema}, withdrawn BOOLEAN", part)
        self.columns = self.schema.names[:-1]
        self.key = list(key)

    def _condensed(self, versions_df: DataFrame, whole_part: bool) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY commit_no DESC) AS age"
        latest_df = versions_df.selectExpr("*", rank_expr).filter("age = 1").drop("age")
        return latest_df.filter("NOT withdrawn") if whole_part else latest_df

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, scoped as in `AppendTable.read`. Filters on key columns are pushed down."""
        return self._condensed(self.versions(before, near), whole_part=True).select(
            *self.columns
        )

    def matching(self, scope_df: DataFrame, before: int | None = None) -> DataFrame:
        """Semi-join the table with `scope_df` on all of that DataFrame's columns, which must determine the partition."""
        return join_without_broadcast(
            self.read(before, scope_df),
            scope_df.distinct(),
            scope_df.columns,
            "left_semi",
        )

    def upsert(self, df: DataFrame, commit: int) -> DataFrame:
        """Insert rows, replacing existing rows with the same key, and return them as stored."""
        return self.append(df.selectExpr("*", "false AS withdrawn"), commit).drop(
            "withdrawn"
        )

    def revise(self, old_df: DataFrame, new_df: DataFrame, commit: int) -> None:
        """Replace `old_df`, a subset of the table, with `new_df`, writing only the inserts, updates and deletes."""
        value_columns = [name for name in self.columns if name not in self.key]
        old_values_df = old_df.selectExpr(
            *self.key, f"struct({', '.join(value_columns)}) AS was"
        )
        joined_df = new_df.selectExpr("*", "true AS stays").join(
            old_values_df, self.key, "full"
        )
        is_changed = any_of(
            [
                "stays IS NULL",
                "was IS NULL",
                *(f"NOT {name} <=> was.{name}" for name in value_columns),
            ]
        )
        self.append(
            joined_df.filter(is_changed).selectExpr("*", "stays IS NULL AS withdrawn"),
            commit,
        )
