"""Word shingles and their circulant MinHash signatures (C-MinHash; Li and Li, 2022).

Classic MinHash needs one permutation per signature coordinate. C-MinHash uses only two: the first
removes any structure in the shingles' slots, and the second is reused for every coordinate with an
increasing circular shift. All values for a shingle are therefore contiguous in memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from hoopcast.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_text_size,
    run_start_mask,
    mix_hash64,
)

SLOT_BITS = 20
BATCH_BYTES = 1 << 20
SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHashSettings:
    """Settings for shingling, MinHash and locality-sensitive hashing (LSH).

    Two sets with Jaccard similarity J share no band with probability (1 - J**band_rows)**bands.
    With the defaults that is 1 in 4 million at J = 0.75, and under 1 in a billion at J = 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 4
    seed: int = 0


def draw_permutations(seed: int) -> np.ndarray:
    """Generate the initial and circulant permutations of the hash slots."""
    # Use the legacy generator because NumPy guarantees its stream is stable across versions.
    rng = np.random.RandomState(seed)
    return np.array([rng.permutation(1 << SLOT_BITS) for _ in range(2)], np.uint32)


def compute_signatures(
    hash_sets: list[np.ndarray], permutations: np.ndarray, length: int
) -> np.ndarray:
    """Compute one signature per hash set, with coordinate k = `min(circulant[initial[slot] + k])`.

    A hash's slot is its top SLOT_BITS bits. The shift wraps around.
    """
    initial, circulant = permutations
    shifts = sliding_window_view(np.append(circulant, circulant[: length - 1]), length)
    signatures = np.full((len(hash_sets), length), 1 << SLOT_BITS, np.uint32)
    for signature, hashes in zip(signatures, hash_sets):
        permuted_slots = initial[hashes >> (64 - SLOT_BITS)]
        for start in range(0, len(permuted_slots), SHINGLE_BATCH_SIZE):
            values = shifts[permuted_slots[start : start + SHINGLE_BATCH_SIZE]]
            np.minimum(signature, values.min(axis=0), out=signature)
    return signatures


def compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute `n_shingles`, a 128-bit `set_digest` and LSH band hashes per `key` and `text`."""
    signature_length = settings.bands * settings.band_rows
    permutations = texts.sparkSession.sparkContext.broadcast(
        draw_permutations(settings.seed)
    )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            hash_sets = shingle_sets(batch["text"], settings.shingle_words)
            signatures = compute_signatures(
                hash_sets, permutations.value, signature_length
            )
            band_hashes = mix_hash64(np.arange(1, settings.bands + 1, dtype=np.uint64))
            for row in range(settings.band_rows):
                band_hashes = mix_hash64(
                    band_hashes + signatures[:, row :: settings.band_rows]
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(hashes) for hashes in hash_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in hash_sets
                    ],
                    "bands": _to_int64_list_array(list(band_hashes)),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, n_shingles bigint, set_digest binary, bands array<bigint>"
    )
    return texts.select("key", "text").mapInArrow(sketch_batches, schema)


def full_shingle_sets(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each `node` with all distinct `shingles` of its `text`, as 64-bit hashes."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, BATCH_BYTES):
            shingles = _to_int64_list_array(
                shingle_sets(batch["text"], settings.shingle_words)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, after ASCII lowercasing.

    A text shorter than `shingle_words` yields one shingle of all its words, or none if it has none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().dictionary_encode()
    vocabulary = tokens.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    token_ids = tokens.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(tokens.dictionary).to_numpy() > 0)[token_ids]
    offsets = np.append(0, np.cumsum(is_word))[token_lists.offsets.to_numpy()]
    word_hashes = vocab_hashes[token_ids[is_word]]
    shingle_hashes = _sequence_hashes(word_hashes, shingle_words)
    hash_sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= shingle_words:
            doc_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
        else:
            doc_hashes = _sequence_hashes(word_hashes[start:end], end - start)
        hash_sets.append(doc_hashes[run_start_mask(doc_hashes)])
    return hash_sets


def _sequence_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    hashes = word_hashes
    for shift in range(1, length):
        hashes = mix_hash64(hashes[:-1]) + word_hashes[shift:]
    return mix_hash64(hashes)


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets(map(len, rows)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
