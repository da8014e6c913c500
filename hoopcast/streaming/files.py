"""Streaming ingestion of CSV result files from a landing directory.

File names in that directory are percent-encoded, so that any name can be stored.
"""

import json
from collections.abc import Iterator
from functools import cache
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.filesystem import SharedPath, arrow_location
from hoopcast.schemas import GAME_SCHEMA, to_ddl
from hoopcast.scratch import cached
from hoopcast.sources.result_files import (
    get_accepted_games,
    league_from_file_name,
    parse_lines,
    get_rejected_lines,
)
from hoopcast.streaming.job import BATCH_BYTES, FeedJob

LEDGER_SCHEMA = "file_name string, league string, accepted bigint, rejected bigint, first_day int, last_day int"


def read_file_feed(
    spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the `file_name` and `csv_text` of each non-empty file arriving in `landing_dir`."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(landing_dir, recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes)
    )
    csv_text = F.col("content").cast("string").alias("csv_text")
    return files.select(_extract_file_name(F.col("path")), csv_text)


class ResultFileIngest(FeedJob):
    """Ingests each file exactly once, writing its games, rejected lines and one ledger row."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        line_key_ddl = "file_name string, line_no int"
        self.games = self.append_table(
            "games", f"{line_key_ddl}, {to_ddl(GAME_SCHEMA)}"
        )
        self.quarantine = self.append_table(
            "quarantine", f"{line_key_ddl}, reason string, line string"
        )
        self.ledger = self.append_table("ledger", LEDGER_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(batch)) as lines:
            self.games.write(get_accepted_games(lines), batch_id)
            self.quarantine.write(get_rejected_lines(lines), batch_id)
            accepted_day = F.when(F.isnull("reason"), F.col("day_num"))
            file_stats = lines.groupBy("file_name").agg(
                F.count(accepted_day).alias("accepted"),
                F.count("reason").alias("rejected"),
                F.min(accepted_day).alias("first_day"),
                F.max(accepted_day).alias("last_day"),
            )
            files = self._files_of(batch_id)
            entries = files.join(file_stats, "file_name", "left").fillna(
                0, ["accepted", "rejected"]
            )
            self.ledger.write(entries.select("*", league_from_file_name()), batch_id)

    def result(self) -> DataFrame:
        return self.ledger.read()

    def _files_of(self, batch_id: int) -> DataFrame:
        """Read a batch's file names from the checkpoint, since empty files produce no rows."""
        checkpoint = SharedPath(self.spark, f"{self.folder}/checkpoint")

        def read_log_offset(batch_num: int) -> int:
            offsets = (checkpoint / f"offsets/{batch_num}").read_text()
            return json.loads(offsets.splitlines()[-1])["logOffset"]

        start = read_log_offset(batch_id - 1) + 1 if batch_id else 0
        end = read_log_offset(batch_id)
        entries = (
            checkpoint / f"sources/0/{offset}" for offset in range(start, end + 1)
        )
        log_paths = [
            str(entry) if entry.exists() else f"{entry}.compact" for entry in entries
        ]
        source_log = self.spark.read.schema("path string, batchId bigint").json(
            log_paths
        )
        paths = (
            source_log.filter(F.col("batchId").between(start, end))
            .select("path")
            .distinct()
        )
        return paths.select(_extract_file_name(_url_decode(F.col("path"))))


def write_files(files: DataFrame) -> None:
    """Write each row's `csv_text` to `<folder>/<file_name>` on the executors. Retries overwrite."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolve_location = cache(arrow_location)
        for batch in batches:
            for row in batch.to_pylist():
                fs, output_dir = resolve_location(row["folder"])
                fs.create_dir(output_dir)
                path = f"{output_dir}/{_encode_file_name(row['file_name'])}"
                with fs.open_output_stream(path, compression=None) as sink:
                    sink.write((row["csv_text"] or "").encode())
            yield batch.select(["file_name"])

    files.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()


def _encode_file_name(name: str) -> str:
    """Percent-encode `name` to prevent path traversal and stop Spark treating it as hidden."""
    encoded = quote(name, safe="")
    return (
        f"%{ord(encoded[0]):02X}{encoded[1:]}"
        if encoded.startswith(("_", "."))
        else encoded
    )


def _extract_file_name(path: Column) -> Column:
    return _url_decode(F.substring_index(path, "/", -1)).alias("file_name")


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
