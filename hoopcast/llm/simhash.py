"""Sliding-window SimHash fingerprints and multi-index hashing in Spark SQL.

Bit b of a window's fingerprint is the majority vote of bit b over its word hashes (Charikar, 2002).
Bit-sliced adders compute all 64 majorities in parallel, and longer windows reuse the counts of
shorter ones, so Spark compiles the computation into a few hundred instructions.

Fingerprints within Hamming distance r differ by at most r // 4 bits in at least one of four blocks
(Norouzi, Punjani and Fleet, 2012). Indexing each block with up to that many bits flipped therefore
finds every such match with an equi-join.
"""

from collections import defaultdict, deque
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
BLOCK_BITS = 16
VOTES_PER_METHOD = 16


def with_fingerprints(df: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add a `fingerprint_<size>` column for each window of `words` starting at `position`.

    Window sizes must be odd. `words` is an array of 64-bit hashes and must cover the longest window.
    """
    counter = _VoteCounter()
    output_cols = df.columns
    prev_size = 0
    for size in sorted(window_sizes):
        for offset in range(prev_size, size):
            counter.add(f"words[position + {offset}]")
            if (offset + 1) % VOTES_PER_METHOD == 0:
                df = _break_codegen_stage(counter.applied_to(df))
        majority_col = counter.at_least(size // 2 + 1)
        df = counter.applied_to(df).withColumn(
            f"fingerprint_{size}", F.col(majority_col)
        )
        output_cols = [*output_cols, f"fingerprint_{size}"]
        prev_size = size
    return _break_codegen_stage(df.select(*output_cols))


def probe_keys(fingerprint: Column, window_size: Column) -> list[Column]:
    """Return one join key per fingerprint block. Keys never collide across blocks or window sizes."""
    return [
        F.shiftright(fingerprint, block * BLOCK_BITS)
        .bitwiseAND((1 << BLOCK_BITS) - 1)
        .bitwiseOR(F.shiftleft(window_size * NUM_BLOCKS + block, BLOCK_BITS))
        for block in range(NUM_BLOCKS)
    ]


def index_keys(fingerprint: Column, window_size: Column, radius: int) -> Column:
    """Return index keys that match at least one probe key of every fingerprint within `radius`."""
    masks = F.lit(flip_masks(radius))
    keys = F.array(*probe_keys(fingerprint, window_size))
    return F.flatten(
        F.transform(
            keys, lambda key: F.transform(masks, lambda mask: key.bitwiseXOR(mask))
        )
    )


def flip_masks(radius: int) -> list[int]:
    """Return all XOR masks that flip at most `radius // NUM_BLOCKS` bits of a block."""
    return [
        sum(1 << bit for bit in bits)
        for n_flips in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(BLOCK_BITS), n_flips)
    ]


def _break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a no-op `explode` so that Spark's code generation starts a new Java method.

    The JVM does not JIT-compile methods over 8,000 bytes, so they run about 20x slower.
    """
    return df.withColumn("once", F.explode(F.array(F.lit(1)))).drop("once")


class _VoteCounter:
    """Builds SQL expressions that count, for each of 64 bits, how many values have it set."""

    def __init__(self):
        self._digits: dict[int, deque[str]] = defaultdict(deque)
        self._depths: dict[str, int] = {}
        self._layers: dict[int, list[str]] = defaultdict(list)

    def add(self, expr: str) -> None:
        self._digits[0].append(self._column(expr))

    def at_least(self, threshold: int) -> str:
        """Return the name of a bitmask column marking bits whose count has reached `threshold`."""
        self._carry()
        lowest_set_bit = (threshold & -threshold).bit_length() - 1
        mask_col = self._digits[lowest_set_bit][0]
        for digit in range(lowest_set_bit + 1, len(self._digits)):
            template = "{} & {}" if threshold >> digit & 1 else "{} | {}"
            mask_col = self._column(template, self._digits[digit][0], mask_col)
        return mask_col

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Add the columns defined since the last call to `df`, in dependency order."""
        self._carry()
        for depth in sorted(self._layers):
            df = df.selectExpr("*", *self._layers.pop(depth))
        return df

    def _carry(self) -> None:
        """Reduce each binary digit to a single column, propagating carries to the next digit."""
        digit = 0
        while digit in self._digits:
            pending = self._digits[digit]
            while len(pending) > 1:
                terms = [pending.popleft() for _ in range(min(3, len(pending)))]
                carry = (
                    "({0} & {1}) | ({2} & ({0} | {1}))"
                    if len(terms) == 3
                    else "{} & {}"
                )
                self._digits[digit + 1].append(self._column(carry, *terms))
                pending.append(self._column(" ^ ".join(["{}"] * len(terms)), *terms))
            digit += 1

    def _column(self, template: str, *inputs: str) -> str:
        name = f"votes_{len(self._depths)}"
        self._depths[name] = 1 + max(
            (self._depths[column] for column in inputs), default=0
        )
        self._layers[self._depths[name]].append(f"{template.format(*inputs)} as {name}")
        return name
