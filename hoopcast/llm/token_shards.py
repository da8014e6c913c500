"""Write and query a tokenized corpus stored as a directory of wavelet-matrix shards.

Executors write shard files directly, using unique file names for each task attempt. Readers only
use files listed in the manifest, which Spark commits, so a failed or retried task can at worst
leave orphaned files. The directory must be accessible to PyArrow on every executor: a mounted
path, HDFS, S3 or GCS.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.running import with_running_totals
from hoopcast.filesystem import SharedPath, arrow_location
from hoopcast.llm.arrays import rebatch_by_text_size
from hoopcast.llm.columns import text_or_empty
from hoopcast.llm.tables import materialize_and_clean_shuffle
from hoopcast.llm.tokenizing import TOKEN_TYPE, TextEncoder
from hoopcast.llm.wavelet_matrix import Shard, WaveletMatrix
from hoopcast.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 21
BATCH_BYTES = 1 << 21
SHARD_SCHEMA = "file string, n_tokens bigint, n_documents bigint, n_bytes bigint"
WRITTEN_SHARD_SCHEMA = f"part bigint, number bigint, {SHARD_SCHEMA}"
MANIFEST_SCHEMA = f"start bigint, {SHARD_SCHEMA}"

# A document's ID and its token IDs as TOKEN_TYPE bytes.
EncodedDocument = tuple[int | None, bytes]


@dataclass(frozen=True)
class TokenShards:
    """Token shards stored in `folder`.

    `manifest` has one row per shard file, with the shard's global token offset in `start`.
    """

    folder: str
    manifest: DataFrame

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        eos_token_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Tokenize each full `text`, append `eos_token_id` and write the shards in `doc_id` order.

        A null or empty text produces only the EOS token. Every row is written: rows with the same
        ID are ordered by text hash, and null IDs sort last. A shard is closed after the document
        that brings it to at least `shard_tokens`, so documents are never split across shards.
        """
        spark = docs.sparkSession
        output_path = SharedPath(spark, folder)
        if (output_path / "manifest").exists():
            raise FileExistsError(f"{output_path} already holds token shards")
        (output_path / "shards").make_folder()
        folder = str(output_path)
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer_broadcast = spark.sparkContext.broadcast({"definition": definition})

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            documents = _encode_documents(
                batches, tokenizer_broadcast.value, eos_token_id
            )
            for shard_idx, shard in enumerate(_pack_shards(documents, shard_tokens)):
                yield pa.RecordBatch.from_pylist(
                    [_write_shard(shard, folder, shard_idx)]
                )

        sort_keys = (F.asc_nulls_last("doc_id"), F.xxhash64("text"))
        texts_df = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards_df = materialize_and_clean_shuffle(
            sorted_df.mapInArrow(write_partition, WRITTEN_SHARD_SCHEMA), "shards"
        )
        offsets_df = with_running_totals(
            shards_df, [], ["part"], ["number"], ["n_tokens"]
        )
        manifest_df = offsets_df.withColumnRenamed("n_tokens_before", "start").drop(
            "part", "number"
        )
        manifest_df.write.parquet(f"{folder}/manifest")
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenShards":
        folder = str(SharedPath(spark, folder))
        return cls(
            folder, spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
        )

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def read_documents(shard: Shard, shard_start: int) -> dict:
            token_ids = shard.tokens.decode().astype(TOKEN_TYPE)
            doc_offsets = shard.bounds
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + doc_offsets[:-1],
                "n_tokens": shard.lengths,
                "ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(token_ids, doc_offsets[1:-1])
                ],
            }

        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return self._per_shard(self.manifest, read_documents, schema)

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, end)`, reading only overlapping shards."""

        def read_tokens(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0), min(end - shard_start, shard.tokens.length)
            )
            return {
                "position": shard_start + positions,
                "token": shard.tokens.access(positions),
            }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        return self._per_shard(
            self.manifest.filter(overlaps), read_tokens, "position bigint, token bigint"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return `n_occurrences` for each distinct `token` in `tokens`."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: Shard, shard_start: int) -> dict:
            counts = [shard.tokens.count(token) for token in distinct_tokens]
            return {
                "token": np.array(distinct_tokens, np.int64),
                "n": np.array(counts, np.int64),
            }

        shard_counts_df = self._per_shard(
            self.manifest, count_tokens, "token bigint, n bigint"
        )
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return each `position` of `token`, with its `doc_id` and `offset` within that document."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            positions = shard.tokens.select(token, np.arange(shard.tokens.count(token)))
            doc_offsets = shard.bounds
            doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
            return {
                "position": shard_start + positions,
                "doc_id": shard.doc_ids[doc_idx],
                "offset": positions - doc_offsets[doc_idx],
            }

        return self._per_shard(
            self.manifest,
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _per_shard(
        self,
        manifest_df: DataFrame,
        shard_fn: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        """Apply `shard_fn(shard, start)` to each shard in `manifest_df` and combine the results."""
        folder = self.folder

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                fs, path = arrow_location(f"{folder}/shards/{entry['file']}")
                with fs.open_input_stream(path) as source:
                    shard = Shard.from_bytes(source.read())
                yield pa.record_batch(shard_fn(shard, entry["start"]))

        partitioned_df = manifest_df.select("file", "start").repartition(
            get_shuffle_partitions(manifest_df.sparkSession)
        )
        return partitioned_df.mapInArrow(read_partition, schema)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], tokenizer_state: dict, eos_token_id: int
) -> Iterator[EncodedDocument]:
    # A broadcast value lives as long as its Python worker, so later tasks reuse the word cache.
    if "encoder" not in tokenizer_state:
        tokenizer_state["encoder"] = TextEncoder(tokenizer_state["definition"])
    eos_bytes = np.array([eos_token_id], TOKEN_TYPE).tobytes()
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        encoded = (
            token_ids + eos_bytes
            for token_ids in tokenizer_state["encoder"].encode(batch["text"])
        )
        yield from zip(batch["doc_id"].to_pylist(), encoded)


def _pack_shards(
    documents: Iterable[EncodedDocument], shard_tokens: int
) -> Iterator[Shard]:
    pending, n_tokens = [], 0
    for document in documents:
        pending.append(document)
        n_tokens += len(document[1]) // TOKEN_TYPE.itemsize
        if n_tokens >= shard_tokens:
            yield _build_shard(pending)
            pending, n_tokens = [], 0
    if pending:
        yield _build_shard(pending)


def _build_shard(documents: list[EncodedDocument]) -> Shard:
    doc_ids, encoded = zip(*documents)
    return Shard(
        np.ma.masked_array(
            [doc_id or 0 for doc_id in doc_ids],
            [doc_id is None for doc_id in doc_ids],
            np.int64,
        ),
        np.array([len(token_ids) // TOKEN_TYPE.itemsize for token_ids in encoded]),
        WaveletMatrix.build(np.frombuffer(b"".join(encoded), TOKEN_TYPE)),
    )


def _write_shard(shard: Shard, folder: str, shard_idx: int) -> dict:
    """Write one shard of the current partition and return its WRITTEN_SHARD_SCHEMA row."""
    partition_id = TaskContext.get().partitionId()
    file_name = f"{partition_id:06}-{shard_idx:05}-{uuid4().hex}.wm"
    fs, path = arrow_location(f"{folder}/shards/{file_name}")
    with fs.open_output_stream(path) as sink:
        n_bytes = sink.write(shard.to_bytes())
    return {
        "part": partition_id,
        "number": shard_idx,
        "file": file_name,
        "n_tokens": shard.tokens.length,
        "n_documents": len(shard.lengths),
        "n_bytes": n_bytes,
    }
