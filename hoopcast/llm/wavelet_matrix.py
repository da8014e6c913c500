"""A wavelet matrix of token ids (Claude, Navarro and Ordóñez, 2015) and its shard file format.

Level k stores bit k of every id, after a stable sort of the ids by their lower bits. Rank (counting
the ones before a position) traces an id down the levels, and select (finding the n-th one) traces
it back up. This supports reading any position, and counting or locating any id, in one step per
level without decoding the rest. Equal ids end up adjacent, so the deeper levels compress well.

A shard file is a header followed by one checksummed zstd frame of little-endian arrays: a validity
byte per document (1 if it has an id), the ids and token counts as int64, and the levels as uint64.
"""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard

from hoopcast.llm.arrays import lengths_to_offsets

MAGIC = b"HOOPWM01"
# The magic bytes, then the numbers of levels, documents and tokens.
HEADER_FORMAT = "<8sQQQ"


class WaveletMatrix:
    """`length` ids stored as `levels`, a row of uint64 per bit. Methods take position arrays."""

    def __init__(self, levels: np.ndarray, length: int):
        self.levels, self.length = levels, length

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        levels = np.zeros((max_id.bit_length(), _n_words(len(ids))), "<u8")
        for level, words in enumerate(levels):
            is_one = ids & (1 << level) != 0
            packed = np.packbits(is_one, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            ids = np.concatenate([ids.compress(~is_one), ids.compress(is_one)])
        return cls(levels, len(ids))

    def decode(self) -> np.ndarray:
        """Decode all ids by inverting each level's sort, starting from the last level."""
        ids = np.zeros(self.length, np.min_scalar_type((1 << len(self.levels)) - 1))
        for level, words in reversed(list(enumerate(self.levels))):
            is_one = np.unpackbits(
                words.view(np.uint8), count=self.length, bitorder="little"
            )
            zeros = np.flatnonzero(is_one == 0)
            ones = np.flatnonzero(is_one.view(bool))
            unsorted = np.empty_like(ids)
            unsorted[zeros], unsorted[ones] = ids[: len(zeros)], ids[len(zeros) :] | (
                1 << level
            )
            ids = unsorted
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at `positions`."""
        ids = np.zeros(len(positions), np.int64)
        for level, words in enumerate(self.levels):
            bit = words.view(np.int64)[positions >> 6] >> (positions & 63) & 1
            ids |= bit << level
            positions = self._descend(level, bit, positions)
        return ids

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each of `positions`."""
        if not 0 <= token < 1 << len(self.levels):
            return np.zeros_like(positions)
        ends = self._follow(token, np.append(0, positions))
        return ends[1:] - ends[0]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([self.length]))[0])

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Locate the occurrences of `token` with these 0-based `ranks`, each below its count."""
        positions = self._follow(token, np.array([0])) + ranks
        for level in reversed(range(len(self.levels))):
            bit = token >> level & 1
            positions = self._select_bit(
                level, bit, positions - bit * self._n_zeros[level]
            )
        return positions

    @cached_property
    def _ones_before(self) -> np.ndarray:
        """Rank directory: per level, the popcount before each word. Cheaper to build than load."""
        popcounts = np.bitwise_count(self.levels)
        return np.cumsum(popcounts, axis=1, dtype=np.int64) - popcounts

    @cached_property
    def _n_zeros(self) -> np.ndarray:
        return self.length - np.bitwise_count(self.levels).sum(axis=1, dtype=np.int64)

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level in range(len(self.levels)):
            positions = self._descend(level, token >> level & 1, positions)
        return positions

    def _descend(
        self, level: int, bit: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = self._ones_before[level, word_index] + np.bitwise_count(
            self.levels[level, word_index] & low_mask
        )
        return np.where(bit, self._n_zeros[level] + n_ones, positions - n_ones)

    def _select_bit(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        words = self.levels[level]
        prefix_counts = self._ones_before[level]
        if not bit:
            words, prefix_counts = ~words, 64 * np.arange(len(words)) - prefix_counts
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        remaining_bits = words[word_index]
        to_skip = ranks - prefix_counts[word_index]
        positions = 64 * word_index
        for width in (32, 16, 8, 4, 2, 1):
            lower_count = np.bitwise_count(remaining_bits & np.uint64((1 << width) - 1))
            in_upper_half = lower_count <= to_skip
            remaining_bits = np.where(
                in_upper_half, remaining_bits >> np.uint64(width), remaining_bits
            )
            to_skip = to_skip - lower_count * in_upper_half
            positions = positions + width * in_upper_half
        return positions


@dataclass(frozen=True)
class Shard:
    """The tokens of consecutive documents. `doc_ids` is masked where a document has no id."""

    doc_ids: np.ma.MaskedArray
    lengths: np.ndarray
    tokens: WaveletMatrix

    @property
    def bounds(self) -> np.ndarray:
        """The starting token offset of each document, followed by the last one's end offset."""
        return lengths_to_offsets(self.lengths)

    def to_bytes(self) -> bytes:
        arrays = (
            (~np.ma.getmaskarray(self.doc_ids)).astype(np.uint8),
            self.doc_ids.filled(0).astype("<i8"),
            self.lengths.astype("<i8"),
            self.tokens.levels,
        )
        body = b"".join(array.tobytes() for array in arrays)
        counts = (len(self.tokens.levels), len(self.lengths), self.tokens.length)
        header = struct.pack(HEADER_FORMAT, MAGIC, *counts)
        return header + zstandard.ZstdCompressor(level=1, write_checksum=True).compress(
            body
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        if not content.startswith(MAGIC):
            raise ValueError("Not a token shard")
        _, n_levels, n_docs, n_tokens = struct.unpack_from(HEADER_FORMAT, content)
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(HEADER_FORMAT) :]), np.uint8
        )
        has_id, doc_ids, lengths, levels = np.split(
            body, [n_docs, 9 * n_docs, 17 * n_docs]
        )
        tokens = WaveletMatrix(
            levels.copy().view("<u8").reshape(n_levels, -1), n_tokens
        )
        doc_ids = np.ma.masked_array(doc_ids.copy().view("<i8"), has_id == 0)
        return cls(doc_ids, lengths.copy().view("<i8"), tokens)


def _n_words(length: int) -> int:
    """Return the number of 64-bit words needed for `length` bits plus the past-the-end position."""
    return length // 64 + 1
