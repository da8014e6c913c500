"""Tests for circulant MinHash and near-duplicate grouping."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hoopcast.llm import minhash, tables
from hoopcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hoopcast.scratch import spool
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    read_sample_documents,
    with_colliding_columns,
)


def test_signature_uses_successive_shifts_of_circulant_permutation():
    permutations = initial, circulant = minhash.draw_permutations(seed=3)
    assert all((np.sort(row) == np.arange(len(row))).all() for row in permutations)
    slots = np.array([5, 77, initial.argmax()], np.uint64)
    (signature,) = minhash.compute_signatures(
        [slots << (64 - minhash.SLOT_BITS)], permutations, 8
    )
    assert list(signature) == [
        np.roll(circulant, -k)[initial[slots]].min() for k in range(8)
    ]


@pytest.mark.parametrize("union", [8, 4000])
def test_minhash_and_band_collision_rates_match_theory(union):
    hashes = np.random.default_rng(0).integers(
        2**64, size=(200, union), dtype=np.uint64
    )
    permutations = minhash.draw_permutations(seed=0)
    left_signatures = minhash.compute_signatures(
        list(hashes[:, union // 8 :]), permutations, 160
    )
    right_signatures = minhash.compute_signatures(
        list(hashes[:, : -union // 8]), permutations, 160
    )
    band_matches = (left_signatures == right_signatures).reshape(200, 40, 4).all(axis=2)
    assert (left_signatures == right_signatures).mean() == pytest.approx(0.75, abs=0.01)
    assert band_matches.mean() == pytest.approx(0.75**4, abs=0.02)
    assert band_matches.any(axis=1).all()


def test_shingle_set_sizes_match_brute_force_on_edge_cases():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        " a b c d ",
        "A b C d E",
        "a b a b a b a b a",
    ]
    shingle_sets = minhash.shingle_sets(pa.array(["left out", *texts]).slice(1), 5)
    assert [len(shingles) for shingles in shingle_sets] == [
        len(brute_force.get_shingles(text)) for text in texts
    ]


def test_groups_match_all_pairs_comparison(spark, small_dir):
    page = generate_text(1, 100)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two words",
        "words two",
        page.upper(),
        long_text,
    ]
    texts += [apply_random_edits(long_text, 0, 100), *[page] * 30]
    # A loosely connected group in which many edges bypass the hubs.
    texts += [
        apply_random_edits(apply_random_edits(page, seed // 3, 3), seed, seed % 3)
        for seed in range(150)
    ]
    # A shared passage with increasingly long unique suffixes, then a chain with disjoint endpoints.
    texts += [
        f"{generate_text(4, 40)} {generate_text(100 + n, 1 + n % 16)}"
        for n in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 6)]
    # The pair with 3 and 4 shingles is exactly at the threshold; the one with 2 and 3 is just below.
    texts += ["a b c d e f g", "a b c d e f g h", "m n o p q r", "m n o p q r s"]
    shuffled_ids = (2**40 + n * 7919 % 1009 for n in range(len(texts)))
    rows = [*read_sample_documents(small_dir), *zip(shuffled_ids, texts)]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force.find_near_duplicate_groups(rows)
    )


def test_keeps_one_row_per_group_after_shuffle_output_loss(spark, monkeypatch):
    def spool_and_drop_shuffle_outputs(df, label):
        spooled_df = spool(df, label)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return spooled_df

    monkeypatch.setattr(tables, "spool", spool_and_drop_shuffle_outputs)
    page = generate_text(1, 100)
    other_page = generate_text(2, 100)
    expected = [(1, page), (1, other_page), (None, page), (3, None), (4, None), (5, "")]
    duplicates = [(1, page), (2, apply_random_edits(page, 0, 1)), (6, other_page)]
    deduplicated = drop_near_duplicates(
        with_colliding_columns(documents(spark, expected + duplicates), "kept")
    ).collect()
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(expected)
    assert_colliding_columns_preserved(deduplicated)
