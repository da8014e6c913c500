"""Exact cross-document substring deduplication using suffix arrays.

A corpus-wide suffix array is unnecessary, because suffixes only need to be compared if their first
`min_length` bytes match. `pieces` partitions the texts into buckets that co-locate such suffixes,
identical pieces are deduplicated, and `suffix_array` finds the maximal repeats of a few buckets at
a time. To avoid skew, oversized buckets, such as that of a heavily duplicated page, are split again
into buckets whose size is independent of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_text_size,
    enumerate_parts,
)
from hoopcast.llm.columns import (
    passthrough_struct,
    document_key,
    let,
    array_scan,
    text_or_empty,
)
from hoopcast.llm.pieces import find_shared_pieces
from hoopcast.llm.suffix_array import NO_GROUP, RepeatTree, build_repeat_tree
from hoopcast.llm.tables import materialize_and_clean_shuffle

OUTPUT_COLUMNS = ("removed", "kept_bytes", "kept_text")
GROUP_COLUMNS = ("group_id", "length", "n_occurrences", "first_doc_id")
# Anchor length as a fraction of the window, and home sizes in windows (coarse and fine passes).
ANCHOR_LENGTH_RATIO = 0.64
HOME_WINDOWS, FINE_HOME_WINDOWS = 1 << 16, 1 << 7


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length in bytes, and limits on how much text a task processes at once.

    `block_bytes` and `bucket_bytes` bound memory usage and never affect which bytes are removed.
    """

    min_length: int = 50
    block_bytes: int = 1 << 22
    bucket_bytes: int = 1 << 17


def find_repeat_groups(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return every occurrence of each maximal repeat that appears in two or more documents.

    Each row has `doc_id`, the byte offset `start`, and its group's `group_id` (a hash of the
    bytes), `length`, `n_occurrences` and `first_doc_id`. A repeat that spans buckets is reported as
    several groups that overlap by `min_length - 1` bytes, each with all of its own occurrences.
    """
    repeats_df = _find_document_repeats(docs, settings, only_covering=False)
    return repeats_df.select("holder.doc_id", "start", *GROUP_COLUMNS)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove from each text every repeat that also occurs in a document with a lower `doc_id`.

    Matching always uses the original texts as UTF-8 bytes and never crosses document boundaries.
    Repeats within one document or among rows with the same ID are kept. Rows with a null ID are
    left unchanged and never cause removals from other rows.

    Adds `removed` (merged byte ranges as `start` and exclusive `end`), `kept_bytes` and
    `kept_text`, in which partially removed characters are replaced with U+FFFD.
    """
    repeats_df = _find_document_repeats(docs, settings, only_covering=True)
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    spans_df = repeats_df.groupBy("holder").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    removals_df = materialize_and_clean_shuffle(
        spans_df.select("holder", _merge_spans(F.col("spans")).alias("removed")), "cuts"
    )

    keyed_df = docs.select(
        passthrough_struct(docs, OUTPUT_COLUMNS), document_key().alias("holder")
    )
    removed = F.coalesce("removed", F.array()).alias("removed")
    text_bytes = text_or_empty("row.text").cast("binary")
    kept_bytes = let(
        text_bytes, lambda data: _remove_byte_ranges(data, F.col("removed"))
    )
    return (
        keyed_df.join(removals_df, "holder", "left")
        .select("row", removed)
        .select("row.*", "removed", kept_bytes.alias("kept_bytes"))
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )


def _find_document_repeats(
    docs: DataFrame, settings: RepeatSettings, only_covering: bool
) -> DataFrame:
    window_size = settings.min_length
    doc_id = F.col("doc_id").cast("bigint")
    texts_df = docs.filter(doc_id.isNotNull()).select(
        document_key().alias("holder"),
        doc_id.alias("first_doc"),
        doc_id.alias("last_doc"),
        F.lit(1).cast("bigint").alias("copies"),
        text_or_empty().cast("binary").alias("text"),
    )
    anchor_length = math.ceil(ANCHOR_LENGTH_RATIO * window_size)
    pieces_df = find_shared_pieces(
        texts_df, window_size, anchor_length, HOME_WINDOWS, settings.block_bytes
    )
    return _BucketScanner(settings, only_covering).repeats(
        pieces_df, may_be_crowded=True
    )


@dataclass(frozen=True)
class _BucketScanner:
    """Scans buckets of pieces for maximal repeats.

    With `only_covering`, it reports just enough occurrences to cover all those outside each
    repeat's first document.
    """

    settings: RepeatSettings
    only_covering: bool

    def repeats(self, pieces_df: DataFrame, may_be_crowded: bool) -> DataFrame:
        """Return the repeat occurrences in `pieces_df` as `holder`, `start` and GROUP_COLUMNS."""
        pieces_df = materialize_and_clean_shuffle(pieces_df, "pieces")
        distinct_df = pieces_df.groupBy("bucket", "piece", "text").agg(
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
            F.sum("copies").alias("copies"),
        )
        distinct_df = distinct_df.withColumnRenamed("piece", "holder")
        repeats_df = (
            self._scan_or_recut(distinct_df)
            if may_be_crowded
            else self._scan(distinct_df)
        )
        repeats_df = repeats_df.withColumnsRenamed(
            {"holder": "piece", "start": "offset"}
        )
        occurrences_df = pieces_df.join(repeats_df, "piece")
        if self.only_covering:
            occurrences_df = occurrences_df.filter("last_doc > first_doc_id")
        return occurrences_df.select(
            "holder", F.expr("start + offset").alias("start"), *GROUP_COLUMNS
        )

    def _scan_or_recut(self, distinct_df: DataFrame) -> DataFrame:
        distinct_df = materialize_and_clean_shuffle(distinct_df, "distinct-pieces")
        bucket_sizes_df = distinct_df.groupBy("bucket").agg(
            F.sum(F.length("text")).alias("n_bytes")
        )
        skewed_buckets_df = materialize_and_clean_shuffle(
            bucket_sizes_df.filter(F.col("n_bytes") > self.settings.bucket_bytes),
            "crowded",
        )
        if skewed_buckets_df.isEmpty():
            return self._scan(distinct_df)
        skewed_pieces_df = distinct_df.join(skewed_buckets_df, "bucket", "semi")
        window_size = self.settings.min_length
        # Every window is an anchor in this pass, so shrink blocks to fit about 10x as many anchors.
        block_bytes = math.ceil(self.settings.block_bytes / 10)
        fine_pieces_df = find_shared_pieces(
            skewed_pieces_df, window_size, window_size, FINE_HOME_WINDOWS, block_bytes
        )
        repeats_df = self._scan(distinct_df.join(skewed_buckets_df, "bucket", "anti"))
        return repeats_df.unionByName(
            self.repeats(fine_pieces_df, may_be_crowded=False)
        )

    def _scan(self, distinct_df: DataFrame) -> DataFrame:
        schema = "holder binary, start bigint, " + ", ".join(
            f"{name} bigint" for name in GROUP_COLUMNS
        )
        partitioned_df = distinct_df.repartition("bucket").sortWithinPartitions(
            "bucket"
        )
        return partitioned_df.mapInArrow(self._scan_partition, schema)

    def _scan_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for pieces in _rebatch_by_bucket(
            rebatch_by_text_size(batches, self.settings.bucket_bytes)
        ):
            yield from self._occurrences(pieces).to_batches()

    def _occurrences(self, pieces: pa.Table) -> pa.Table:
        strings = pieces["text"].to_pylist()
        tree = build_repeat_tree(strings, self.settings.min_length)
        first_doc, last_doc, copies = (
            pieces[name].to_numpy()[tree.string]
            for name in ("first_doc", "last_doc", "copies")
        )
        group_first_doc = tree.fold(first_doc, min)
        if self.only_covering:
            group_idx, suffix_idx = _covering_occurrences(
                tree, group_first_doc, first_doc, last_doc
            )
        else:
            is_shared = group_first_doc < tree.fold(last_doc, max)
            group_idx, idx_in_group = enumerate_parts(
                (tree.high - tree.low) * is_shared
            )
            suffix_idx = tree.low[group_idx] + idx_in_group
        string_idx = tree.string[suffix_idx]
        start = tree.offset[suffix_idx]
        length = tree.length[group_idx]
        spans = zip(string_idx.tolist(), start.tolist(), (start + length).tolist())
        group_ids = [
            xxhash.xxh3_64_intdigest(strings[i][begin:end]) for i, begin, end in spans
        ]
        cumulative_copies = lengths_to_offsets(copies)
        return pa.table(
            {
                "holder": pieces["holder"].take(string_idx),
                "start": start,
                "group_id": np.array(group_ids, np.uint64).view(np.int64),
                "length": length,
                "n_occurrences": (
                    cumulative_copies[tree.high] - cumulative_copies[tree.low]
                )[group_idx],
                "first_doc_id": group_first_doc[group_idx],
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches so that no bucket is split across tables. Input must be sorted by bucket."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        buckets = table["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield table.slice(0, last_bucket_start)
        pending = table.slice(last_bucket_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _covering_occurrences(
    tree: RepeatTree,
    group_first_doc: np.ndarray,
    first_doc: np.ndarray,
    last_doc: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return group and suffix indices covering every occurrence outside its group's first document.

    The first copy of a piece needs each suffix's longest group that occurs in an earlier document,
    unless an earlier suffix's match already covers it. Later copies need only the group of the
    whole piece.
    """
    has_earlier_doc = group_first_doc[tree.deepest] < first_doc
    longest_group = np.where(
        has_earlier_doc, tree.deepest, tree.next_change(group_first_doc)[tree.deepest]
    )
    position_key = tree.string << 32 | tree.offset
    suffix_idx = np.argsort(position_key)
    suffix_idx = suffix_idx[longest_group[suffix_idx] != NO_GROUP]
    max_ends = np.maximum.accumulate(
        position_key[suffix_idx] + tree.length[longest_group[suffix_idx]]
    )
    suffix_idx = suffix_idx[np.diff(max_ends, prepend=-1) > 0]
    whole_piece_idx = np.flatnonzero(
        (tree.offset == 0) & (last_doc > first_doc) & ~has_earlier_doc
    )
    return np.append(
        longest_group[suffix_idx], tree.deepest[whole_piece_idx]
    ), np.append(suffix_idx, whole_piece_idx)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. `spans` must be sorted."""

    def merge(max_ends: Column) -> Column:
        def has_gap(start: Column, prev_end: Column) -> Column:
            return F.coalesce(start > prev_end, F.lit(True))

        first_spans = F.filter(
            spans, lambda span, i: has_gap(span["start"], F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends, lambda end, i: has_gap(F.get(spans, i + 1)["start"], end)
        )
        return F.zip_with(
            first_spans["start"],
            ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    return let(array_scan(spans["end"], F.greatest), merge)


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    """Return `data` with the given byte `ranges` removed."""

    def segment_before(i: Column) -> Column:
        start = F.coalesce(F.get(ranges, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(ranges, i)["start"], F.length(data))
        return F.substring(
            data, (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string")

    segments = F.transform(F.sequence(F.lit(0), F.size(ranges)), segment_before)
    return F.concat_ws("", segments).cast("binary")
