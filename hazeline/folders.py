"""Job output and checkpoint directories, and small-file I/O on any file system that Spark supports."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Avoid writing hidden .crc checksum files on local or mounted disks. Other file systems ignore these options.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class MissingInput(FileNotFoundError):
    """Raised when a stage's input is missing or incomplete."""

    def __init__(self, stage: str, path: str):
        super().__init__(f"Stage '{stage}' needs {path}, which is absent or unfinished")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="hazeline-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_job_dir(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return the job's subdirectory of `output_dir`. If unset, log and return a new path in the shared directory.

    Jobs overwrite only their own files in that subdirectory, never `output_dir` or its other contents.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{job_name}"
    job_dir = f"{get_shared_dir(spark)}/hazeline-output/{uuid.uuid4().hex}/{job_name}"
    log.warning("%s was given no output folder and writes to %s", job_name, job_dir)
    return job_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    Use this instead of `checkpointed` for iterative state. A checkpoint inherits its plan's size estimate,
    which every join multiplies, so after about 20 iterations computing the estimate dominates the runtime. A written
    table has accurate size statistics and supports column pruning. Each call uses a new directory, which is deleted
    when the application exits.
    """
    return materialize_all([df])


def materialize_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Like `materialize`, but compute one or more DataFrames sequentially and append them to a single table."""
    dir_name = uuid.uuid4().hex
    for df in parts:
        spark = df.sparkSession
        path = f"{get_shared_dir(spark)}/hazeline-scratch/{dir_name}"
        df.write.options(**RAW_LOCAL_FS_OPTIONS).parquet(path, mode="append")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects. PySpark has no public API for them."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for key, value in RAW_LOCAL_FS_OPTIONS.items():
        hadoop_conf.set(key, value)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path on a local or mounted disk, or None for any other file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def entries(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's immediate children using a paginated listing. For a file, yield its own path."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield statuses.next().getPath().toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a run's configuration."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
