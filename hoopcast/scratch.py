"""Scratch storage in the shared directory, where intermediate results survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from hoopcast.filesystem import SharedPath

SHARED_DIR_CONF = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by `spark.checkpoint.dir`.

    A checkpoint directory is optional only in local mode, which falls back to the application's
    own directory. Spark deletes that directory when the session stops.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONF} to a folder that all executors can reach"
            )
        shared_dir = SparkFiles.getRootDirectory()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_output_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory for persistent output."""
    return f"{get_shared_dir(spark).rstrip('/')}/hoopcast/{label}-{uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> SharedPath:
    """Create a temporary directory under the shared directory, deleted on application exit."""
    temp_dir = SharedPath(spark, new_output_dir(spark, label))
    temp_dir.make_folder()
    temp_dir.remove_on_exit()
    return temp_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet, giving readers column pruning and accurate size statistics."""
    return _write_and_read(df, f"{create_temp_dir(df.sparkSession, label)}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors within a `with` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def staging_folder(target: SharedPath) -> Iterator[SharedPath]:
    """Yield a hidden staging directory on the same file system as `target`; delete it on exit."""
    staging_dir = target.parent / f"_staging-{uuid4().hex}"
    staging_dir.make_folder()
    try:
        yield staging_dir
    finally:
        staging_dir.remove()


class IterationCheckpoint:
    """Per-iteration checkpoints for an iterative job. Only the last two are retained."""

    def __init__(self, spark: SparkSession, label: str):
        self._folder = create_temp_dir(spark, label)
        self._passes = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back to truncate its lineage."""
        self._passes += 1
        checkpointed = _write_and_read(df, str(self._folder / f"pass-{self._passes}"))
        if self._passes > 2:
            (self._folder / f"pass-{self._passes - 2}").remove()
        return checkpointed


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    # These tables are mostly doubles, so dictionary encoding only adds overhead.
    df.write.option("parquet.enable.dictionary", "false").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
