"""Replay stored tables as streams to backfill or test a streaming job.

A table is split into a few deliveries that land one at a time. After each one, the job resumes from
its checkpoint and processes the new data, just as a scheduled job would.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.filesystem import SharedPath
from hoopcast.scratch import create_temp_dir
from hoopcast.streaming.files import read_file_feed, write_files
from hoopcast.streaming.job import FeedJob, read_feed

NUM_DELIVERIES = 3


@dataclass(frozen=True)
class Playback:
    """A replay source: deliveries staged in `waiting` move to `landing`, which `feed` reads."""

    waiting: SharedPath
    landing: SharedPath
    feed: DataFrame

    @classmethod
    def of_table(
        cls, df: DataFrame, table_name: str, order_by: str | None = None
    ) -> "Playback":
        """Stage an input table as Parquet deliveries, split by `order_by` range or else by hash."""
        staging_dir, landing_dir = _create_replay_dirs(df.sparkSession)
        bucket = _range_bucket(df, order_by) if order_by else _hash_bucket(*df.columns)
        df.withColumn("delivery", bucket).write.parquet(
            str(staging_dir), partitionBy="delivery"
        )
        return cls(
            staging_dir,
            landing_dir,
            read_feed(df.sparkSession, str(landing_dir), table_name),
        )

    @classmethod
    def of_files(cls, files: DataFrame) -> "Playback":
        """Stage (`file_name`, `csv_text`) rows as CSV files, split into deliveries."""
        staging_dir, landing_dir = _create_replay_dirs(files.sparkSession)
        delivery_dir = F.concat(
            F.lit(f"{staging_dir}/delivery="), _hash_bucket("file_name")
        )
        write_files(files.withColumn("folder", delivery_dir))
        return cls(
            staging_dir,
            landing_dir,
            read_file_feed(files.sparkSession, str(landing_dir)),
        )

    def deliver(self, delivery_id: int) -> None:
        delivery_dir = self.waiting / f"delivery={delivery_id}"
        if delivery_dir.exists():
            delivery_dir.move_to(self.landing / f"delivery-{delivery_id}")


def replay(job: FeedJob, *playbacks: Playback) -> DataFrame:
    """Run `job` on each delivery in turn and return its output table."""
    for delivery_id in range(NUM_DELIVERIES):
        for playback in playbacks:
            playback.deliver(delivery_id)
        job.catch_up(*(playback.feed for playback in playbacks))
    return job.result()


def _create_replay_dirs(spark: SparkSession) -> tuple[SharedPath, SharedPath]:
    temp_dir = create_temp_dir(spark, "playback")
    (temp_dir / "landing").make_folder()
    return temp_dir / "waiting", temp_dir / "landing"


def _range_bucket(df: DataFrame, order_by: str) -> Column:
    lower, upper = (
        bound or 0 for bound in df.agg(F.min(order_by), F.max(order_by)).first()
    )
    boundaries = (
        lower + (upper - lower) * i // NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)
    )
    return sum((F.col(order_by) > boundary).cast("int") for boundary in boundaries)


def _hash_bucket(*columns: str) -> Column:
    return F.pmod(F.hash(*columns), F.lit(NUM_DELIVERIES))
