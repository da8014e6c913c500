"""Tests for the suffix array and for repeated-passage removal across buckets and tasks."""

import random
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopcast.llm.pieces import BLOCKS_PER_TASK, anchor_runs, find_shared_pieces
from hoopcast.llm.repeats import (
    OUTPUT_COLUMNS,
    RepeatSettings,
    remove_repeats,
    find_repeat_groups,
)
from hoopcast.llm.suffix_array import build_repeat_tree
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

PASSAGE = generate_text(0, 60)


def assert_exact_cuts(
    result_rows: list, input_rows: list[tuple], length: int = 50
) -> None:
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept_bytes))
        for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force.without_repeats(input_rows, length))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("a\0b", min_size=5, max_size=24), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_repeat_tree_contains_all_maximal_repeats_and_occurrences(texts, min_length):
    strings = [text.encode() for text in texts]
    tree = build_repeat_tree(strings, min_length)
    positions = list(zip(tree.string.tolist(), tree.offset.tolist()))
    actual = {
        strings[tree.string[low]][tree.offset[low] :][:length]: set(positions[low:high])
        for length, low, high in zip(tree.length, tree.low, tree.high)
    }
    assert len(actual) == len(tree.length)
    assert actual == brute_force.find_maximal_repeats(strings, min_length)
    for position, deepest in zip(positions, tree.deepest):
        assert tree.length[deepest] == max(
            len(text) for text in actual if position in actual[text]
        )


@pytest.mark.parametrize(("window", "anchor"), [(50, 32), (50, 50), (7, 3), (1, 1)])
def test_anchor_runs_cover_each_window_once_with_consistent_labels(window, anchor):
    strings = [
        b"",
        generate_text(1, 6000).encode(),
        b"short",
        generate_text(1, 5000).encode(),
        b"a" * 300,
        b"",
    ]
    labels, seen = {}, []
    for row, start, end, label in zip(*anchor_runs(strings, window, anchor)):
        for offset in range(start, end):
            assert (
                labels.setdefault(strings[row][offset : offset + window], label)
                == label
            )
            seen.append((row, offset))
    assert seen == [
        (n, p) for n, text in enumerate(strings) for p in range(len(text) - window + 1)
    ]


def test_removes_exactly_the_repeated_bytes_from_edge_cases_and_samples(
    spark, small_dir
):
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (-(2**63), PASSAGE[:70]),
        (None, PASSAGE),
        (2**63 - 1, f"é{PASSAGE}é"),
        *[(2000, f"è{PASSAGE}è {PASSAGE}")] * 2,
        (2000, f"the same id, another text: {PASSAGE}"),
        *[(2001, "x" * 49), (2002, "x" * 49), (2003, "y" * 50), (2004, "y" * 50)],
        *[(2005, "p" * 25), (2006, "q" * 25), (2007, "p" * 25 + "q" * 25)],
    ]
    rows = read_sample_documents(small_dir) + edge_case_rows
    result_rows = remove_repeats(
        with_colliding_columns(documents(spark, rows), *OUTPUT_COLUMNS)
    ).collect()
    assert_exact_cuts(result_rows, rows)
    assert_colliding_columns_preserved(result_rows)
    assert [row.kept_text for row in result_rows if row.doc_id == 2**63 - 1] == ["é�"]


def test_splitting_skewed_buckets_and_long_texts_preserves_results(spark):
    texts = [apply_random_edits(PASSAGE, seed, seed % 4) for seed in range(150)]
    texts += [
        f"{generate_text(seed, 9)} {PASSAGE[:120]} {generate_text(-seed, 9)}"
        for seed in range(1, 100)
    ]
    texts += [
        generate_text(7, 12_000),
        apply_random_edits(generate_text(7, 12_000), 1, 3),
        "a" * 70_000,
        "b" + "a" * 99,
    ]
    texts += ["abc " * 500, "x" + "abc " * 300]
    rows = list(enumerate(reversed(texts)))
    small_limits = RepeatSettings(block_bytes=20_000, bucket_bytes=2_000)
    assert_exact_cuts(
        remove_repeats(documents(spark, rows), small_limits).collect(), rows
    )


def test_removes_deeply_nested_repeats_over_binary_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(120)
    ]
    small_limits = RepeatSettings(min_length=13, block_bytes=3000, bucket_bytes=300)
    assert_exact_cuts(
        remove_repeats(documents(spark, rows), small_limits).collect(), rows, length=13
    )


def test_groups_list_all_occurrences_including_non_adjacent(spark):
    other = generate_text(5, 40)
    texts = {1: f"a{PASSAGE}b", 2: f"cc{PASSAGE}d{PASSAGE}", 3: PASSAGE, 4: PASSAGE}
    texts |= {
        5: f"{other}!",
        6: f"?{other}",
        7: f"#{other[20:120]}#",
        8: f"{generate_text(8, 30)} " * 2,
    }
    groups = defaultdict(list)
    for row in find_repeat_groups(documents(spark, texts.items())).collect():
        groups[texts[row.doc_id].encode()[row.start :][: row.length]].append(row)
    assert len(groups[PASSAGE.encode()]) == 5
    assert len(groups[other[20:120].encode()]) == 3
    for repeat, rows in groups.items():
        expected = [
            (doc_id, start)
            for doc_id, text in texts.items()
            for start in range(len(text.encode()))
            if text.encode().startswith(repeat, start)
        ]
        assert sorted((row.doc_id, row.start) for row in rows) == expected
        assert expected[0][0] < expected[-1][0]
        group_metadata = {
            (row.group_id, row.n_occurrences, row.first_doc_id) for row in rows
        }
        assert group_metadata == {(rows[0].group_id, len(expected), expected[0][0])}


def test_shuffle_partition_count_scales_with_input_size(spark):
    metadata_columns = (
        "id as holder",
        "id as first_doc",
        "id as last_doc",
        "1L as copies",
    )
    texts = spark.range(7 * BLOCKS_PER_TASK).selectExpr(
        *metadata_columns, "binary(repeat('a', 100)) as text"
    )
    pieces = find_shared_pieces(
        texts, window=50, anchor=32, home_windows=128, block_bytes=100
    )
    plan = pieces._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\(block#\w+, (\d+)\)", plan)) == {"7"}


def test_handles_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
