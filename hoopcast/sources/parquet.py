"""Parquet tables that the jobs publish and keep up to date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.filesystem import SharedPath
from hoopcast.schemas import SEASON_KEY
from hoopcast.session import create_empty_df


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write `df` as the table `name` under `output_dir` and return the written table.

    Overwrites an existing table, but raises `FileExistsError` if the path holds anything else.
    """
    path = f"{output_dir}/{name}"
    entries = SharedPath(df.sparkSession, path).names()
    if not all(entry.startswith(("part-", "_", ".")) for entry in entries):
        raise FileExistsError(f"{path} exists and is not a published table")
    df.write.parquet(path, mode="overwrite")
    return _read_with_same_schema(df, path)


def overwrite_season_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the league/season partitions present in `df` and return the full table.

    All other partitions are left unchanged.
    """
    writer = df.hint("rebalance", *SEASON_KEY).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(SEASON_KEY))
    return _read_with_same_schema(df, path)


def initialise_season_partitions(df: DataFrame, path: str) -> DataFrame:
    """Write the initial season partitions unless a prior run completed; return the stored table."""
    marker = SharedPath(df.sparkSession, path) / "_FILLED"
    if not marker.exists():
        overwrite_season_partitions(df, path)
        marker.write_text("")
    return _read_with_same_schema(df, path)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class AppendTable:
    """A versioned table that stores each append, such as a micro-batch, in its own directory.

    A version becomes visible once its write commits, and rewriting a version overwrites it. Writes
    are therefore idempotent: a job restarted at any point neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str] = ()

    def versions(self, before: int | None = None) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = SharedPath(self.spark, self.path).matching("version=*/_SUCCESS")
        versions = (
            int(path.split("/")[0].removeprefix("version=")) for path in markers
        )
        return sorted(
            version for version in versions if before is None or version < before
        )

    def write(self, df: DataFrame, version: int) -> None:
        df = df.select(*self._empty().columns)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self.partition_by).parquet(f"{self.path}/version={version}")

    def read(self) -> DataFrame:
        return self.read_versions(self.versions()).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, with a `version` column identifying each row's source."""
        return self.read_folders([f"version={version}" for version in versions])

    def partitions(self, versions: Sequence[int]) -> dict[str, str]:
        """Map each partition to its directory in the latest of `versions` that contains it."""
        root = SharedPath(self.spark, self.path)
        partition_glob = "/*=*" * len(self.partition_by)
        patterns = (
            f"version={version}{partition_glob}" for version in sorted(versions)
        )
        subdirs = (subdir for pattern in patterns for subdir in root.matching(pattern))
        return {subdir.partition("/")[2]: subdir for subdir in subdirs}

    def read_folders(self, subdirs: Sequence[str]) -> DataFrame:
        empty_df = self._empty().withColumn("version", F.lit(None).cast("bigint"))
        if not subdirs:
            return empty_df
        reader = self.spark.read.schema(empty_df.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in subdirs)).select(
            empty_df.columns
        )

    def _empty(self) -> DataFrame:
        return create_empty_df(self.spark, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the latest row per key, backed by an `AppendTable`.

    An upsert writes only the changed rows. A row that fails the SQL predicate `is_live` is a
    tombstone that deletes its key. `keys` must include the log's partition columns.
    """

    log: AppendTable
    keys: Sequence[str]
    is_live: str = "true"

    def next_version(self) -> int:
        return max(self.log.versions(), default=-1) + 1

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Insert, update or delete the keys in `changes`, which must have one row per key."""
        self.log.write(changes, version)

    def read(self, before: int | None = None, only: Column | None = None) -> DataFrame:
        """Read the current table, or its state prior to version `before`, as needed for retries.

        `only` is a predicate on columns that are immutable for a key. It is pushed down to the
        scans, so non-matching partitions and row groups are neither read nor merged.
        """
        return self._merged(before, F.lit(True) if only is None else only).filter(
            self.is_live
        )

    def compact(self) -> None:
        """Write a full snapshot of each partition updated since the last compaction.

        This bounds the merge work at read time. No other partition is read or written.
        """
        _, deltas = self._versions(None, self._snapshots.versions())
        if deltas:
            updated_partitions = self.log.partitions(deltas)
            self._snapshots.write(
                self._merged(None, F.lit(True), updated_partitions), deltas[-1]
            )

    @property
    def _snapshots(self) -> AppendTable:
        return replace(self.log, path=f"{self.log.path}/compacted")

    def _versions(
        self, before: int | None, snapshots: list[int]
    ) -> tuple[list[int], list[int]]:
        """Return the log's initial version, if any, and the later versions not yet compacted."""
        versions = self.log.versions(before)
        last_compacted = max(snapshots, default=-1)
        return versions[:1], [
            version for version in versions[1:] if version > last_compacted
        ]

    def _merged(
        self,
        before: int | None,
        only: Column,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key.

        Recent tombstones are retained so that a fully deleted partition still gets a directory.
        """

        def read_base(table: AppendTable, partition_dirs: dict[str, str]) -> DataFrame:
            names = (
                partition_dirs
                if partitions is None
                else partition_dirs.keys() & partitions
            )
            return table.read_folders([partition_dirs[name] for name in names]).drop(
                "version"
            )

        snapshots = self._snapshots.versions(before)
        initial, deltas = self._versions(before, snapshots)
        compacted = self._snapshots.partitions(snapshots)
        uncompacted = {
            k: v for k, v in self.log.partitions(initial).items() if k not in compacted
        }
        base_df = read_base(self.log, uncompacted).union(
            read_base(self._snapshots, compacted)
        )
        base_df = base_df.filter(only).filter(self.is_live)
        if not deltas:
            return base_df
        changes = self.log.read_versions(deltas).filter(only)
        if len(deltas) > 1:
            row_num = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            changes = changes.withColumn("age", row_num).filter("age = 1")
        join_condition = [
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        ]
        unchanged = base_df.alias("old").join(
            changes.alias("new"), join_condition, "anti"
        )
        return unchanged.union(changes.select(*base_df.columns))
