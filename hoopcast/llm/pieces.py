"""Split texts into pieces so that identical windows are always assigned to the same bucket.

A window's anchor is its substring with the lowest hash (a minimizer), so identical windows have the
same anchor and adjacent windows usually share one. A window whose anchor occurs in no other
document cannot be a duplicate and is skipped. Every other anchor is assigned a home bucket, which
corresponds to one segment of one document containing it. Adjacent windows with the same home bucket
form one piece, so a copied passage is shuffled once, intact, and colocated with its original.

A piece has a `bucket`, its `text`, a 128-bit digest of that text (`piece`), and its `start` offset
in its `holder`. It represents `copies` occurrences in documents from `first_doc` to `last_doc`.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    enumerate_parts,
    mix_hash64,
)
from hoopcast.session import get_shuffle_partitions

# Number of windows hashed per chunk, sized to keep the hashes in the CPU cache.
HASH_CHUNK_SIZE = 1 << 15
BLOCKS_PER_TASK = 32
PASSTHROUGH_COLUMNS = ("holder", "first_doc", "last_doc", "copies")
PIECE_SCHEMA = "start bigint, bucket bigint, piece binary, text binary"
# Anchors are shuffled as 64-bit entries: 32 bits of anchor key, 31 of home bucket and this flag.
# The remaining key bits identify the `part` that aggregates it. Collisions only add extra pieces.
MULTI_DOCUMENT_FLAG = np.uint64(1)
HOME_MASK = np.uint64(0xFFFF_FFFE)
ENTRIES_SCHEMA = "block bigint, part bigint, entries binary"


class Runs(NamedTuple):
    """Runs of consecutive windows: those in [`start`, `end`) of text `row` share a `label`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    label: np.ndarray

    def only(self, indexer: np.ndarray) -> "Runs":
        return Runs(*(column[indexer] for column in self))

    def merged(self) -> "Runs":
        """Merge adjacent runs that have the same label."""
        is_start = (
            run_start_mask(self.row)
            | run_start_mask(self.label)
            | (self.start != np.roll(self.end, 1))
        )
        return self.only(is_start)._replace(end=self.end[np.roll(is_start, -1)])

    def split(self, max_length: int) -> "Runs":
        run_index, part_index = enumerate_parts(
            -((self.start - self.end) // max_length)
        )
        parts = self.only(run_index)
        start = parts.start + part_index * max_length
        return parts._replace(
            start=start, end=np.minimum(start + max_length, parts.end)
        )


def find_shared_pieces(
    texts: DataFrame, window: int, anchor: int, home_windows: int, block_bytes: int
) -> DataFrame:
    """Return pieces covering every `window`-byte substring that occurs in multiple documents.

    The result may include a few false positives. `texts` must have a binary `text` column and the
    PASSTHROUGH_COLUMNS. It is processed in blocks of about `block_bytes`, and each block emits an
    anchor once, regardless of how many of its documents contain it. If `anchor` equals `window`,
    every piece consists of windows from its home segment. The number of distinct pieces per bucket
    is then bounded by `home_windows` alone, regardless of how many documents contain them.
    """
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    exchange = _AnchorExchange(window, anchor, home_windows, math.ceil(n_blocks / 2))

    def report_anchors(block: pa.Table) -> pa.Table:
        return exchange.report(block)

    def extract_pieces(block: pa.Table, assignments: pa.Table) -> pa.Table:
        return exchange.cut(block, assignments)

    hashed = texts.select(
        *PASSTHROUGH_COLUMNS, "text", F.xxhash64("holder").alias("hash")
    )
    block_texts = hashed.withColumn("block", F.pmod("hash", F.lit(n_blocks)))
    # This shuffle moves all texts, so add partitions if the session's setting is too low for them.
    n_tasks = math.ceil(n_blocks / BLOCKS_PER_TASK)
    if n_tasks > get_shuffle_partitions(texts.sparkSession):
        block_texts = block_texts.repartition(n_tasks, "block")
    blocks = block_texts.groupBy("block")
    reports = blocks.applyInArrow(report_anchors, ENTRIES_SCHEMA)
    home_buckets = reports.groupBy("part").applyInArrow(
        _assign_anchor_homes, ENTRIES_SCHEMA
    )
    schema = f"{texts.select(*PASSTHROUGH_COLUMNS).schema.toDDL()}, {PIECE_SCHEMA}"
    return blocks.cogroup(home_buckets.groupBy("block")).applyInArrow(
        extract_pieces, schema
    )


def anchor_runs(strings: list[bytes], window: int, anchor: int) -> Runs:
    """Group all windows of `strings` into runs labelled with their anchor hash."""
    data = np.frombuffer(b"".join([*strings, bytes(window)]), np.uint8)
    offsets = lengths_to_offsets(map(len, strings))
    is_start = np.zeros(offsets[-1] + 1, bool)
    is_start[offsets] = is_start[np.maximum(offsets[1:] - window + 1, offsets[:-1])] = (
        True
    )
    labels = [np.zeros(0, np.uint64)]
    for start in range(0, offsets[-1], HASH_CHUNK_SIZE):
        minimizers = _window_minimizers(
            data[start : start + HASH_CHUNK_SIZE + window], window, anchor
        )
        is_start[start + 1 : start + len(minimizers)] |= (
            minimizers[1:] != minimizers[:-1]
        )
        labels.append(
            minimizers.compress(is_start[start : start + len(minimizers) - 1])
        )
    bounds = np.flatnonzero(is_start)
    row = np.searchsorted(offsets, bounds[:-1], "right") - 1
    runs = Runs(
        row,
        bounds[:-1] - offsets[row],
        bounds[1:] - offsets[row],
        np.concatenate(labels),
    )
    return runs.only(bounds[:-1] + window <= offsets[row + 1])


def _window_minimizers(data: np.ndarray, window: int, anchor: int) -> np.ndarray:
    """Return each window's minimum substring hash, computing hashes and minima by doubling."""
    width = min(8, 1 << (anchor.bit_length() - 1))
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    while width < anchor:
        step = min(width, anchor - width)
        hashes = mix_hash64(hashes[:-step]) + hashes[step:]
        width = width + step
    hashes = mix_hash64(hashes)
    while width < window:
        step = min(width - anchor + 1, window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


@dataclass(frozen=True)
class _AnchorExchange:
    """Per-block steps that run before and after anchors are aggregated in `n_parts` partitions."""

    window: int
    anchor: int
    home_windows: int
    n_parts: int

    def report(self, block: pa.Table) -> pa.Table:
        """Emit each distinct anchor with its lowest candidate home bucket in this block."""
        runs = self._keyed_runs(block["text"].to_pylist())
        runs = runs.only(np.argsort(runs.label))
        group_starts = np.flatnonzero(run_start_mask(runs.label))
        holder_hash, first_doc, last_doc = (
            block[name].to_numpy()[runs.row]
            for name in ("hash", "first_doc", "last_doc")
        )
        home_bucket = (
            mix_hash64((holder_hash + runs.start // self.home_windows).view(np.uint64))
            >> 32
        )
        is_multi_doc = np.minimum.reduceat(
            first_doc, group_starts
        ) < np.maximum.reduceat(last_doc, group_starts)
        keys = runs.label[group_starts]
        entries = (
            keys << 32
            | np.minimum.reduceat(home_bucket, group_starts) & HOME_MASK
            | is_multi_doc
        )
        return _pack_entries(
            block["block"][0].as_py(), (keys >> 32).view(np.int64), entries
        )

    def cut(self, block: pa.Table, assignments: pa.Table) -> pa.Table:
        """Build pieces from the block's windows whose anchors were assigned a home bucket."""
        strings = block["text"].to_pylist()
        runs = self._keyed_runs(strings)
        part, entries = _unpack_entries(assignments.sort_by("part"), "part")
        keys = np.append(part.view(np.uint64) << 32 | entries >> 32, ~np.uint64(0))
        key_index = np.searchsorted(keys, runs.label)
        is_assigned = keys[key_index] == runs.label
        runs = runs.only(is_assigned)._replace(
            label=entries[key_index[is_assigned]] & HOME_MASK
        )
        # Only repetitive text produces runs much longer than their home segment.
        return _build_pieces_table(
            block, strings, runs.merged().split(2 * self.home_windows), self.window
        )

    def _keyed_runs(self, strings: list[bytes]) -> Runs:
        runs = anchor_runs(strings, self.window, self.anchor)
        return runs._replace(
            label=mix_hash64(runs.label) % np.uint64(self.n_parts << 32)
        )


def _assign_anchor_homes(reports: pa.Table) -> pa.Table:
    """For each block, return the lowest home bucket of each anchor found in multiple documents."""
    block, entries = _unpack_entries(reports, "block")
    sort_order = np.argsort(entries)
    sorted_entries = entries[sort_order]
    is_first = run_start_mask(sorted_entries >> 32)
    is_single_doc = (
        is_first & np.roll(is_first, -1) & (sorted_entries & MULTI_DOCUMENT_FLAG == 0)
    )
    assignments = np.empty_like(entries)
    is_shared = np.empty(len(entries), bool)
    assignments[sort_order] = sorted_entries[is_first][np.cumsum(is_first) - 1]
    is_shared[sort_order] = ~is_single_doc
    return _pack_entries(
        block[is_shared], reports["part"][0].as_py(), assignments[is_shared]
    )


def _pack_entries(
    block: np.ndarray | int, part: np.ndarray | int, entries: np.ndarray
) -> pa.Table:
    """Serialize each run of `entries` with the same block and part into one row."""
    block, part = (
        np.broadcast_to(np.int64(value), entries.shape) for value in (block, part)
    )
    run_starts = np.flatnonzero(run_start_mask(block) | run_start_mask(part))
    packed = pa.array(
        [chunk.tobytes() for chunk in np.split(entries, run_starts)[1:]], pa.binary()
    )
    return pa.table(
        {"block": block[run_starts], "part": part[run_starts], "entries": packed}
    )


def _unpack_entries(table: pa.Table, id_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize `table` into parallel arrays of `id_col` values and entries."""
    chunks = table["entries"].to_pylist()
    counts = np.array([len(chunk) // 8 for chunk in chunks], np.int64)
    return np.repeat(table[id_col].to_numpy(), counts), np.frombuffer(
        b"".join(chunks), np.uint64
    )


def _build_pieces_table(
    table: pa.Table, strings: list[bytes], runs: Runs, window: int
) -> pa.Table:
    spans = zip(runs.row.tolist(), runs.start.tolist(), runs.end.tolist())
    texts = [strings[row][start : end + window - 1] for row, start, end in spans]
    return pa.table(
        {name: table[name].take(runs.row) for name in PASSTHROUGH_COLUMNS}
        | {
            "start": runs.start,
            "bucket": runs.label.view(np.int64),
            "piece": pa.array(map(xxhash.xxh3_128_digest, texts), pa.binary()),
            "text": pa.array(texts, pa.binary()),
        }
    )
