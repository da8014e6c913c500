"""MLlib-compatible gradient boosting for binary classification, at a fraction of the per-row cost.

Features are binned once and cached on the executors in blocks. Each tree level takes one pass, in
which every task aggregates its residuals by node, feature and bin. Only these histograms, whose
size is set by the hyperparameters, are sent to the driver. Only the smaller of two sibling nodes is
aggregated; the other's histogram is obtained by subtraction from the parent's.

Transferring a cached block to Python takes longer than aggregating it. So if the shared directory
is mounted, each block's bins are written there once, and every pass memory-maps that file.

Histograms hold complex numbers, so that one addition updates both the residual sum (the real part)
and the row count (the imaginary part).
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from operator import add
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, Row, SparkSession

from hoopcast.models.trees import Tree, as_mllib_model
from hoopcast.scratch import create_temp_dir
from hoopcast.session import map_concurrently

BLOCK_ROWS = 60_000
REPARTITION_BATCH_ROWS = 1_000
# Each extra task in a pass costs about as much as aggregating this many rows.
TASK_OVERHEAD_ROWS = 20_000
MAX_ROWS_PER_TASK = 1_000_000
# Cached margins lag by up to this many trees, which each pass adds on the fly.
TREES_PER_REFRESH = 12
# Bin edges come from a summary of about this many values per feature, or bins**2 if that is larger.
QUANTILE_SUMMARY_SIZE = 10_000
MAX_ROWS_PER_SUMMARY_VALUE = 32
# Histograms totalling more than this many bytes are merged on the executors first.
DIRECT_BYTES = 32 << 20
# Gains within this relative tolerance are tied, and the lowest feature index wins.
TIE_TOLERANCE = 1e-11
MIN_GAIN = 1e-18


@dataclass(frozen=True)
class Block:
    """Binned rows with their labels (-1 or 1) and their margins from the trees applied so far.

    Each row of `codes` packs the bins of `packed` features, `bits` bits each, aggregated jointly.
    `filed` replaces `codes` with a file path, and `opened` loads the array back.
    """

    codes: np.ndarray | str
    bits: int
    packed: int
    labels: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(cls, chunks: Sequence[Row], bits: int) -> "Block":
        labels = np.frombuffer(b"".join(chunk.labels for chunk in chunks), np.int8)
        bins = np.frombuffer(b"".join(chunk.bins for chunk in chunks), _bin_dtype(bits))
        codes = bins.reshape(len(labels), -1).T.copy()
        packed = 2 if bits <= 5 else 1
        if packed == 2:
            codes, low_codes = codes[::2].astype(np.uint16) << bits, codes[1::2]
            codes[: len(low_codes)] |= low_codes
        return cls(codes, bits, packed, labels, np.zeros(len(labels)))

    def filed(self, directory: str) -> "Block":
        """Return a copy with its codes saved in `directory`. Each attempt writes its own file."""
        np.save(path := f"{directory}/{uuid4().hex}.npy", self.codes)
        return replace(self, codes=path)

    def opened(self) -> "Block":
        """Return the block with its codes as an array, memory-mapping them if they are on disk."""
        if not isinstance(self.codes, str):
            return self
        return replace(self, codes=np.asarray(np.load(self.codes, mmap_mode="r")))

    def column(self, position: int) -> np.ndarray:
        """Return every row's bin index for the feature at `position`."""
        codes = self.codes[position // self.packed]
        if self.packed == 1:
            return codes
        return codes & ((1 << self.bits) - 1) if position % 2 else codes >> self.bits

    def after(self, trees: Sequence[tuple[Tree, float]]) -> "Block":
        """Return a copy with the weighted predictions of `trees` added to the margins."""
        margins = self.margins.copy()
        get_column = cache(self.opened().column)
        for tree, weight in trees:
            margins += (weight * np.array(tree.value)).take(
                tree.leaves(get_column, len(margins))
            )
        return replace(self, margins=margins)

    def add_to(
        self, cells: np.ndarray, tree: Tree, nodes: list[int], is_first_tree: bool
    ) -> None:
        """Accumulate the rows in `nodes` of `tree` into `cells`, by row of codes, node and code.

        The root's row counts are the same for every tree, so only the first tree computes them.
        """
        rows, offsets = slice(None), np.intp(0)
        if tree.splits:
            node_offsets = np.full(len(tree.value), -1)
            node_offsets[nodes] = np.arange(len(nodes)) << (self.bits * self.packed)
            offsets = node_offsets.take(tree.leaves(self.column, len(self.labels)))
            rows = np.flatnonzero(offsets >= 0)
            offsets = offsets[rows]
        labels = self.labels[rows].astype(float)
        margins = self.margins[rows]
        # The first tree fits the labels; later trees fit the negative gradient of the log loss.
        residuals = (
            labels if is_first_tree else 4 * labels / (1 + np.exp(2 * labels * margins))
        )
        if not (tree.splits or is_first_tree):
            for totals, codes in zip(cells, self.codes):
                totals += np.bincount(codes, residuals, len(totals))
            return
        increments = residuals + 1j
        for totals, codes in zip(cells, self.codes):
            np.add.at(
                totals,
                (codes.take(rows) if tree.splits else codes) + offsets,
                increments,
            )


def fit_gbt(
    examples: DataFrame, size: int, estimator: GBTClassifier
) -> GBTClassificationModel:
    """Fit a GBT model to `size` materialized `examples` with a `features` array and a 0/1 `label`.

    `estimator` supplies maxIter, stepSize, maxDepth, maxBins and minInstancesPerNode.
    """
    (model,) = fit_gbt_candidates(examples, size, [estimator])
    return model


def fit_gbt_candidates(
    examples: DataFrame, size: int, candidates: Sequence[GBTClassifier]
) -> list[GBTClassificationModel]:
    """Fit all `candidates` concurrently, as in `fit_gbt`. Those with equal maxBins share blocks."""
    with ExitStack() as stack:
        blocks_by_bins = {
            bins: stack.enter_context(_cached_blocks(examples, size, bins))
            for bins in {estimator.getMaxBins() for estimator in candidates}
        }
        spark = examples.sparkSession
        return map_concurrently(
            spark,
            lambda candidate: _fit_gbt_on_blocks(
                spark, *blocks_by_bins[candidate.getMaxBins()], candidate
            ),
            candidates,
        )


@contextmanager
def _cached_blocks(
    examples: DataFrame, size: int, bins: int
) -> Iterator[tuple[RDD, list[np.ndarray], int]]:
    """Yield the cached blocks of `examples`, each feature's bin edges and the bits per bin index.

    Checkpointing truncates the lineage, which would otherwise be sent to every task of every pass.
    """
    edges = _compute_bin_edges(examples, size, bins)
    bits = max(1, max(map(len, edges)).bit_length())
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    n_partitions = math.ceil(
        max(
            min(math.sqrt(size / TASK_OVERHEAD_ROWS), n_cores), size / MAX_ROWS_PER_TASK
        )
    )
    binned = _bin_examples(examples, edges, bits, n_partitions)
    temp_dir = create_temp_dir(examples.sparkSession, "bins")
    if mount_path := temp_dir.mounted_at():
        binned = binned.map(lambda block: block.filed(mount_path))
    try:
        binned.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
        binned.count()
        yield binned, edges, bits
    finally:
        binned.unpersist()
        temp_dir.remove()


def _fit_gbt_on_blocks(
    spark: SparkSession,
    binned: RDD,
    edges: list[np.ndarray],
    bits: int,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    blocks = binned
    weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    shape = (len(edges), 1 << bits)
    ensemble = []
    n_applied = 0
    try:
        for weight in weights:
            if len(ensemble) - n_applied == TREES_PER_REFRESH:
                if blocks is not binned:
                    blocks.unpersist()
                blocks, n_applied = _refresh_margins(binned, ensemble), len(ensemble)
            histogram_fn = partial(
                _compute_histograms, blocks, shape, ensemble[n_applied:], not ensemble
            )
            (root_histogram,) = histogram_fn(Tree(), [0])
            if not ensemble:
                root_counts = root_histogram.imag
            root_histogram = root_histogram.real + 1j * root_counts
            tree = _grow_tree(
                root_histogram,
                histogram_fn,
                estimator.getMaxDepth(),
                estimator.getMinInstancesPerNode(),
            )
            ensemble.append((tree, weight))
    finally:
        if blocks is not binned:
            blocks.unpersist()
    trees = [tree for tree, _ in ensemble]
    for tree in trees:
        for node, (feature, split_bin, *children) in tree.splits.items():
            tree.splits[node] = (feature, float(edges[feature][split_bin]), *children)
    return as_mllib_model(spark, trees, weights, len(edges), estimator)


def _grow_tree(
    root_histogram: np.ndarray,
    histogram_fn: Callable[[Tree, list[int]], np.ndarray],
    max_depth: int,
    min_rows: int,
) -> Tree:
    """Grow a tree level-wise, with bins as thresholds. `histogram_fn` computes node histograms."""
    tree = Tree()

    def add_node(total: complex) -> int:
        tree.value.append(float(total.real / total.imag))
        tree.rows.append(int(total.imag))
        return len(tree.value) - 1

    level = {add_node(root_histogram[0].sum()): root_histogram}
    for remaining_depth in reversed(range(max_depth)):
        level_splits = []
        for node, histogram in level.items():
            if split := _best_split(histogram, min_rows):
                feature, split_bin = split
                sides = np.split(histogram[feature], [split_bin + 1])
                children = [add_node(side.sum()) for side in sides]
                tree.splits[node] = (*split, *children)
                level_splits.append(
                    (histogram, *sorted(children, key=tree.rows.__getitem__))
                )
        if not level_splits or not remaining_depth:
            break
        level = {}
        smaller_histograms = histogram_fn(
            tree, [smaller for _, smaller, _ in level_splits]
        )
        for (parent_histogram, smaller, larger), histogram in zip(
            level_splits, smaller_histograms
        ):
            level |= {smaller: histogram, larger: parent_histogram - histogram}
    return tree


def _best_split(histogram: np.ndarray, min_rows: int) -> tuple[int, int] | None:
    """Return the (feature, last left bin) split with the largest variance reduction, if any."""
    cumulative = histogram.cumsum(axis=1)
    residual_sum = cumulative[0, -1].real
    n_rows = cumulative[0, -1].imag
    n_left = cumulative.imag
    n_right = n_rows - cumulative.imag
    centered_left_sum = cumulative.real - n_left * (residual_sum / n_rows)
    is_valid = np.minimum(n_left, n_right) >= min_rows
    gains = np.divide(
        centered_left_sum**2,
        n_left * n_right,
        out=np.zeros(n_left.shape),
        where=is_valid,
    )
    if (best_gain := gains.max()) <= MIN_GAIN:
        return None
    return divmod(
        int(np.argmax(gains >= best_gain * (1 - TIE_TOLERANCE))), gains.shape[1]
    )


def _compute_histograms(
    blocks: RDD,
    shape: tuple[int, int],
    pending_trees: list[tuple[Tree, float]],
    is_first_tree: bool,
    tree: Tree,
    nodes: list[int],
) -> np.ndarray:
    """Compute the histograms of `nodes` by feature and bin in one pass over all rows."""
    aggregate_partition = partial(
        _task_histograms, shape, pending_trees, is_first_tree, tree, nodes
    )
    total_bytes = (
        blocks.getNumPartitions()
        * len(nodes)
        * math.prod(shape)
        * np.dtype(complex).itemsize
    )
    if total_bytes > DIRECT_BYTES:
        return blocks.mapPartitions(aggregate_partition).treeReduce(add)
    totals = np.zeros(len(nodes) * math.prod(shape), complex)
    for bitmap, sums, counts in blocks.context.runJob(
        blocks, lambda x: map(_to_sparse_histograms, aggregate_partition(x))
    ):
        is_nonzero = np.unpackbits(bitmap, count=len(totals)).view(bool)
        totals.real[is_nonzero] += sums
        totals.imag[is_nonzero] += counts
    return totals.reshape(len(nodes), *shape)


def _to_sparse_histograms(
    histograms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode non-zero cells as a bitmap, sums and counts, as large results are slow to transfer."""
    is_nonzero = histograms != 0
    cells = histograms[is_nonzero]
    count_dtype = np.min_scalar_type(int(cells.imag.max(initial=0)))
    return np.packbits(is_nonzero), cells.real.copy(), cells.imag.astype(count_dtype)


def _task_histograms(
    shape: tuple[int, int],
    pending_trees: list[tuple[Tree, float]],
    is_first_tree: bool,
    tree: Tree,
    nodes: list[int],
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    _freeze_gc_once()
    (n_features, bins), cells = shape, None
    for block in map(Block.opened, blocks):
        if cells is None:
            cells = np.zeros(
                (len(block.codes), len(nodes), *[bins] * block.packed), complex
            )
        block.after(pending_trees).add_to(
            cells.reshape(len(cells), -1), tree, nodes, is_first_tree
        )
    if cells is not None:
        if cells.ndim == 4:
            cells = np.stack([cells.sum(axis=3), cells.sum(axis=2)], axis=1)
        yield cells.reshape(-1, len(nodes), bins)[:n_features].swapaxes(0, 1)


@cache
def _freeze_gc_once() -> None:
    """Exclude loaded libraries from the garbage collection after each task. Runs once per worker.

    Traversing their objects takes several times as long as a histogram pass.
    """
    gc.collect()
    gc.freeze()


def _refresh_margins(binned: RDD, trees: list[tuple[Tree, float]]) -> RDD:
    """Cache blocks with the margins of all `trees`, without growing the lineage during training."""
    broadcast_trees = binned.context.broadcast(trees)
    blocks = binned.map(lambda block: block.after(broadcast_trees.value))
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _bin_dtype(bits: int) -> np.dtype:
    return np.min_scalar_type((1 << bits) - 1)


def _bin_examples(
    examples: DataFrame, edges: list[np.ndarray], bits: int, n_partitions: int
) -> RDD:
    """Bin `examples` into blocks. A value's bin is the number of its feature's edges below it.

    Rows are repartitioned in small chunks to avoid skew, as every pass waits for its slowest task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            binned_columns = map(np.searchsorted, edges, _feature_matrix(batch).T)
            bins = np.column_stack(
                [column.astype(_bin_dtype(bits)) for column in binned_columns]
            )
            labels = (2 * batch["label"].to_numpy() - 1).astype(np.int8)
            split_indices = range(
                REPARTITION_BATCH_ROWS, batch.num_rows, REPARTITION_BATCH_ROWS
            )
            chunks = [
                [x.tobytes() for x in np.split(array, split_indices)]
                for array in (bins, labels)
            ]
            yield pa.record_batch(chunks, ["bins", "labels"])

    def build_blocks(chunks: Iterable[Row]) -> Iterator[Block]:
        buffer, n_rows = [], 0
        for chunk in chunks:
            buffer.append(chunk)
            n_rows += len(chunk.labels)
            if n_rows >= BLOCK_ROWS:
                yield Block.of(buffer, bits)
                buffer, n_rows = [], 0
        if buffer:
            yield Block.of(buffer, bits)

    encoded = examples.mapInArrow(encode, "bins binary, labels binary")
    return encoded.repartition(n_partitions).rdd.mapPartitions(build_blocks)


def _compute_bin_edges(examples: DataFrame, size: int, bins: int) -> list[np.ndarray]:
    """Compute each feature's thresholds for up to `bins` bins of roughly equal frequency.

    Each batch is sorted and sampled at evenly spaced ranks; small tables keep every value.
    """
    bins = min(bins, size)
    stride = min(
        math.ceil(size / max(QUANTILE_SUMMARY_SIZE, bins**2)),
        MAX_ROWS_PER_SUMMARY_VALUE,
    )

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not np.isfinite(matrix := _feature_matrix(batch)).all():
                raise ValueError("Trees need finite inputs")
            ranks = np.arange(min(stride, batch.num_rows) // 2, batch.num_rows, stride)
            values = [np.sort(column)[ranks] for column in matrix.T]
            yield pa.record_batch(
                {"position": np.arange(len(values)), "values": values}
            )

    def compute_feature_edges(summaries: pa.Table) -> pa.Table:
        edges = _quantile_edges(
            summaries["values"].combine_chunks().flatten().to_numpy(), bins
        )
        return pa.table({"position": summaries["position"][:1], "edges": [edges]})

    summaries = examples.mapInArrow(
        summarize_batches, "position bigint, values array<double>"
    )
    feature_edges = summaries.groupBy("position").applyInArrow(
        compute_feature_edges, "position bigint, edges array<double>"
    )
    return [np.array(edges) for _, edges in sorted(feature_edges.collect())]


def _quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between distinct values that are closest to the target quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    cumulative_counts = counts.cumsum()
    target_ranks = np.full(bins - 1, len(values) / bins).cumsum()
    edge_indices = np.arange(bins - 1)
    nearest = np.searchsorted(
        (cumulative_counts[:-1] + cumulative_counts[1:]) / 2, target_ranks, "right"
    )
    # If a frequent value spans several quantiles, assign them the subsequent midpoints.
    selected = np.maximum.accumulate(nearest - edge_indices) + edge_indices
    return midpoints[selected[selected < len(midpoints)]]
