"""Shared streaming job infrastructure: a job directory, a checkpoint and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopcast.schemas import SEASON_KEY, TABLE_SCHEMAS, to_ddl
from hoopcast.sources.parquet import AppendTable, KeyedTable

STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Process backlogs in micro-batches of this size, so a restart reprocesses at most one batch.
BATCH_BYTES = 64 << 30
COMPACTION_INTERVAL = 25


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from `landing_dir` using the schema of the named input table."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(landing_dir, recursiveFileLookup=True)


class FeedJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in one directory.

    A job recreated with the same directory resumes from the existing checkpoint.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.keyed_tables: list[KeyedTable] = []

    def plan(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming transformation. By default, return the single feed unchanged."""
        (feed,) = feeds
        return feed

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, *feeds: DataFrame, **trigger) -> StreamingQuery:
        """Start the query with `DataStreamWriter.trigger` arguments (default: once a minute)."""
        writer = (
            self.plan(*feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_and_compact)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
        )
        with _streaming_defaults(self.spark):
            return writer.start()

    def catch_up(self, *feeds: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        with _streaming_defaults(self.spark):
            self.start(*feeds, availableNow=True).awaitTermination()

    def append_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Register a `KeyedTable`, partitioned by whichever of league and season are in `keys`."""
        log = self.append_table(
            name, schema, [key for key in SEASON_KEY if key in keys]
        )
        self.keyed_tables.append(KeyedTable(log, keys, **options))
        return self.keyed_tables[-1]

    def _store_and_compact(self, batch: DataFrame, batch_id: int) -> None:
        self.store(batch, batch_id)
        if batch_id and batch_id % COMPACTION_INTERVAL == 0:
            for table in self.keyed_tables:
                table.compact()


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A query retains the values it starts with."""
    # State partitions are never coalesced, so default the partition count to the cluster's cores.
    num_cores = str(spark.sparkContext.defaultParallelism)
    defaults = STATE_DEFAULTS | {
        "spark.sql.shuffle.partitions": num_cores,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores,
    }
    missing_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
