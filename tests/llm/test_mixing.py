"""Tests for per-source targets, exact budget truncation and the mixed corpus."""

from collections import Counter

import pytest

from hoopcast.llm import mixing
from hoopcast.llm.queries import plan_standard_mix
from hoopcast.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
# The last two names sort one way by code point and the other way in UTF-16.
SOURCE_SHARES = {"hot": 300, "Zeta": 60, None: 40, "": 9, "tiny": 1, "～": 70, "🏀": 70}


def make_corpus() -> list[tuple]:
    sources = [
        source for source, n_docs in SOURCE_SHARES.items() for _ in range(n_docs)
    ]
    rows = [
        (n, generate_text(n, 1 + n % 40), source) for n, source in enumerate(sources)
    ]
    rows += [(None, text, "odd") for text in EDGE_CASE_TEXTS] + [(-1, None, "wordless")]
    return (
        rows
        + [(-2, "all the same", "ties")] * 400
        + [(-3, generate_text(0, 20_000), "one long")]
    )


def total_by_source(pairs) -> Counter:
    totals = Counter()
    for source, amount in pairs:
        totals[source] += amount
    return totals


def test_each_source_contributes_exactly_its_rounded_target(spark):
    rows = make_corpus()
    plan = plan_standard_mix(
        with_colliding_columns(
            create_small_df(spark, rows, DOCUMENTS_SCHEMA), *mixing.OUTPUT_COLUMNS
        )
    )
    plan_rows = plan.collect()
    assert Counter(row[:3] for row in plan_rows) == Counter(rows)
    assert_colliding_columns_preserved(plan_rows)

    sizes = total_by_source(
        (source, len(brute_force.split_words(text))) for _, text, source in rows
    )
    targets = brute_force.compute_source_targets(sizes)
    assert targets["tiny"] == 3 * sizes["tiny"]
    budgets = Counter({source: int(target + 0.5) for source, target in targets.items()})
    assert total_by_source((row.source, row.taken) for row in plan_rows) == budgets
    for row in plan_rows:
        assert (row.size, row.source_size) == (
            len(brute_force.split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        epochs = budgets[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    truncated_counts = Counter(
        row.source for row in plan_rows if row.size and row.taken % row.size
    )
    assert set(truncated_counts.values()) == {1}

    mixed = mixing.expand_mix(plan.withColumn("whole", plan["text"])).collect()
    mixed_word_counts = (
        (row.source, len(brute_force.split_words(row.text))) for row in mixed
    )
    assert total_by_source(mixed_word_counts) == budgets
    assert all(row.whole.startswith(row.text) for row in mixed)


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    docs = create_small_df(spark, make_corpus(), DOCUMENTS_SCHEMA)

    def weight_hot_source_only(sources):
        return sources.selectExpr("*", "if(source = 'hot', 1, null) as weight")

    def sample_rows(df, seed: int) -> set:
        return set(
            mixing.plan_mix(df, weight_hot_source_only, 0.1, seed=seed)
            .filter("taken > 0")
            .collect()
        )

    baseline = sample_rows(docs, seed=0)
    assert {row.source for row in baseline} == {"hot"}
    configure({"spark.sql.shuffle.partitions": 7})
    assert (
        sample_rows(docs.repartition(5), seed=0)
        == baseline
        != sample_rows(docs, seed=1)
    )
