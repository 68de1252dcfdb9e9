"""Run streaming queries with exactly-once table writes, so they can be stopped at any point.

Spark's checkpoint records the files in each micro-batch, and every table uses the batch ID as its commit number.
On restart, Spark replays the incomplete batch: completed commits are skipped, and the rest are recomputed from the
table state before that batch. No data is lost or counted twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from hazeline.folders import escape_glob, exists, glob_paths


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger settings for a stream.

    With an `interval` such as `1 minute`, the stream keeps running. Without one, it processes the available files
    and stops.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint under `job_dir`."""
    spark = stream_df.sparkSession
    checkpoint_dir = f"{job_dir}/checkpoint"
    if not exists(spark, checkpoint_dir) and glob_paths(
        spark, f"{escape_glob(job_dir)}/*/commit=0"
    ):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so new batches would be taken for finished ones"
        )
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger_options)
        .start(checkpointLocation=checkpoint_dir)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
