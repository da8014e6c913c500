"""Spark session defaults and the settings that control job parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

GAMES_PER_TASK_CONF = "spark.hoopcast.gamesPerTask"
ROWS_PER_WINDOW_CONF = "spark.hoopcast.rowsPerWindow"
CONCURRENT_JOBS_CONF = "spark.hoopcast.concurrentJobs"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates from compressed files are far too low, so broadcast only on AQE runtime stats.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Build a session with this library's defaults. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("hoopcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def games_per_task(spark: SparkSession) -> int:
    """Return the maximum games rated in one task; larger seasons are distributed across tasks."""
    return int(spark.conf.get(GAMES_PER_TASK_CONF, "4000000"))


def get_max_rows_per_window(spark: SparkSession) -> int:
    """Return the maximum rows per window partition sorted in one task; larger ones are chunked."""
    return int(spark.conf.get(ROWS_PER_WINDOW_CONF, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply `func` to each item in a thread pool so independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(int(spark.conf.get(CONCURRENT_JOBS_CONF, "12"))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run zero-argument functions concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. model weights) that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return create_small_df(spark, [], schema)


def union_tables(
    spark: SparkSession, dfs: Iterable[DataFrame], schema: str
) -> DataFrame:
    """Union zero or more DataFrames, selecting the columns in `schema` from each."""
    empty_df = create_empty_df(spark, schema)
    return reduce(
        DataFrame.union, (df.select(empty_df.columns) for df in dfs), empty_df
    )
