"""Mix sources to target weights with exact word budgets.

Each source is sorted by a hash key, giving a deterministic pseudorandom order, and truncated where
its running word count reaches its budget. The key space is split into ranges that are sorted in
parallel. Only the range totals are combined, so a dominant source does not cause partition skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopcast.distributed.running import chunk_offsets, with_running_totals
from hoopcast.llm.columns import (
    WORD_PATTERN,
    passthrough_struct,
    text_or_empty,
    split_words,
)
from hoopcast.scratch import spool
from hoopcast.session import get_shuffle_partitions

OUTPUT_COLUMNS = ("size", "source_size", "target", "taken")


def with_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign `weight` round-robin from `cycle`, in code point order of `source`, nulls last."""
    sort_cols = ["is_null", "source"]
    counted = sources.withColumns(
        {"is_null": F.col("source").isNull(), "sources": F.lit(1)}
    )
    partitioned = counted.repartitionByRange(*sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    ranked = with_running_totals(
        spool(partitioned, "sources"), [], ["range"], sort_cols, ["sources"]
    )
    cycle_index = (F.col("sources_before") % len(cycle)).cast("int")
    return ranked.select(
        *sources.columns, F.lit(list(cycle))[cycle_index].alias("weight")
    )


def source_targets(
    sources: DataFrame, share: float = 1.0, max_epochs: int = 3
) -> DataFrame:
    """Add a `target` word count, given one row per source with `source_size` and `weight`.

    The total budget, `share` times the corpus word count, is allocated by weight. Each target is
    capped at `max_epochs` times its source size, and the excess is redistributed until no target
    exceeds its cap. Sources without a positive weight get a target of 0.
    """
    sources = spool(sources, "weights")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    scale, n_capped = 0.0, None
    while True:
        is_capped = cap < scale * weight
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(
                share * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
            ).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), scale * weight)
            )
        # The scale never decreases, so every iteration but the last caps at least one more source.
        scale = max(scale, totals.left / totals.open_weight)
        n_capped = totals.n_full


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's word count (`size`), `source_size`, `target` and words sampled (`taken`).

    `weight_fn` adds `weight` to a DataFrame of `source` and `source_size`, where null counts as its
    own source; see `source_targets` for how weights become targets. For each source, `taken` sums
    to exactly the rounded target: full epochs of every document, then a partial epoch in key order,
    which truncates at most one document. A text without words has size 0. Duplicate rows count
    separately; they tie in the sort order and are interchangeable. The texts are scanned twice.
    """
    keyed = docs.select(
        passthrough_struct(docs, OUTPUT_COLUMNS),
        _source_key(),
        F.size(split_words(text_or_empty())).cast("bigint").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 1
        ).alias("key"),
    )
    keys_per_range = (2**63 - 1) // get_shuffle_partitions(docs.sparkSession)
    keyed = keyed.withColumn("key_range", F.expr(f"key div {keys_per_range}"))
    partition_cols = ["key_range", "source_key"]
    range_sizes = spool(
        keyed.groupBy(*partition_cols).agg(F.sum("size").alias("size")), "ranges"
    )

    sources = range_sizes.groupBy("source_key.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = source_targets(weight_fn(sources), share, max_epochs)
    offsets = chunk_offsets(range_sizes, ["source_key"], ["key_range"], ["size"])
    offsets = offsets.join(
        targets.select(_source_key(), "source_size", "target"), "source_key"
    )

    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    size = F.col("size")
    epoch_size = F.greatest("source_size", F.lit(1))
    budget = F.round("target").cast("bigint")
    remaining = budget % epoch_size - (
        F.col("size_offset") + F.sum(size).over(window) - size
    )
    n_sampled = F.call_function("div", budget, epoch_size) * size + F.least(
        F.greatest(remaining, F.lit(0)), size
    )
    return (
        keyed.join(offsets, partition_cols)
        .withColumn("taken", n_sampled)
        .select("row.*", *OUTPUT_COLUMNS)
    )


def expand_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode the plan into the mixed corpus, with one row per input row and zero-based `epoch`.

    A copy that exceeds the budget is truncated after its last sampled word and flagged `is_cut`.
    Rows with no sampled words are dropped.
    """
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size"))
    exploded = mix_plan.filter("taken > 0").withColumn("epoch", F.explode(epochs))
    remaining = F.col("taken") - F.col("epoch") * F.col("size")
    spaced_words = F.regexp_extract_all("text", F.lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated_text = F.concat_ws("", F.slice(spaced_words, 1, remaining.cast("int")))
    is_truncated = remaining < F.col("size")
    text = F.when(is_truncated, truncated_text).otherwise(F.col("text"))
    return exploded.withColumns({"text": text, "is_cut": is_truncated})


def _source_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")
