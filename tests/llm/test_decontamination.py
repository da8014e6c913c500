"""SimHash windows, the multi-index, and finding benchmark items that are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hoopcast.llm import simhash
from hoopcast.llm.decontamination import (
    OUTPUT_COLUMNS,
    WINDOW_SIZES,
    OverlapSettings,
    find_overlaps,
    flag_contaminated,
)
from hoopcast.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    documents,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def test_fingerprints_match_bitwise_majority_vote(spark):
    rng = random.Random(0)
    word_hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    df = create_small_df(
        spark,
        [(word_hashes, p) for p in range(20)],
        "words array<bigint>, position int",
    )
    for row in simhash.with_fingerprints(df, WINDOW_SIZES).collect():
        for size in WINDOW_SIZES:
            window = word_hashes[row.position :][:size]
            votes = [
                sum(word_hash >> bit & 1 for word_hash in window) for bit in range(64)
            ]
            expected = sum(1 << bit for bit in range(64) if 2 * votes[bit] > size)
            assert row[f"fingerprint_{size}"] == to_signed_int64(expected)


def test_fingerprint_codegen_stays_below_jit_method_size_limit(spark, capsys):
    columns = ("sequence(id, 99) as words", "explode(sequence(0, 9)) as position")
    df = spark.range(1).selectExpr(*columns)
    simhash.with_fingerprints(df, WINDOW_SIZES).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("radius", [3, 7, 11])
def test_fingerprints_at_hamming_radius_share_an_index_key(spark, radius):
    rng, pairs = random.Random(radius), []
    for _ in range(300):
        bits = rng.getrandbits(64)
        flip_mask = sum(1 << b for b in rng.sample(range(64), radius))
        pairs.append((to_signed_int64(bits), to_signed_int64(bits ^ flip_mask)))
    index_keys = simhash.index_keys(F.col("a"), F.lit(31), radius)
    shares_key = F.arrays_overlap(
        index_keys, F.array(*simhash.probe_keys(F.col("b"), F.lit(31)))
    )
    assert create_small_df(spark, pairs, "a bigint, b bigint").filter(
        shares_key
    ).count() == len(pairs)


def test_overlaps_are_consistent_with_brute_force(spark):
    items = [
        generate_text(1000 + n, n)
        for n in (5, 6, 9, 13, 17, 22, 30, 39, 45, 53, 60, 90, 400)
    ]
    texts = [generate_text(seed, 200) for seed in range(10)]
    for n, item in enumerate(items):
        reformatted = item.upper().replace(" ", ",\n")
        without_first_word = item.split(" ", 1)[1]
        texts += [
            item,
            f"{generate_text(n, 50)} ({reformatted})",
            f"{without_first_word} {generate_text(n, 9)}",
        ]
        texts += [
            f"{generate_text(n, 30)} {apply_random_edits(item, s, 1 + s % 2)} {generate_text(s, 30)}"
            for s in range(10)
        ]
    texts.append(f"{generate_text(99, 60_000)} {items[6]}")
    multi_pass_settings = OverlapSettings(broadcast_rows=20_000)
    docs = documents(spark, enumerate(texts))
    overlaps = find_overlaps(
        docs, make_benchmark_df(spark, enumerate(items)), multi_pass_settings
    )
    assert_no_python_udfs(overlaps)
    actual = {(row.doc_id, row.item_id): row for row in overlaps.collect()}

    expected = {
        (doc_id, item_id): similarity
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (similarity := brute_force.max_passage_jaccard(text, item)) >= 0.75
    }
    assert all(0.75 <= row.similarity <= expected[pair] for pair, row in actual.items())
    assert all(
        actual[pair].similarity == 1 for pair, best in expected.items() if best == 1
    )
    fuzzy_detected = [pair in actual for pair, best in expected.items() if best < 1]
    assert sum(fuzzy_detected) >= 0.9 * len(fuzzy_detected) > 30
    assert actual[len(texts) - 1, 6].start == 60_000


def test_flagging_handles_edge_cases_and_shared_templates(spark):
    template = generate_text(1, 50)
    question = generate_text(2, 20)
    items = [(n, f"{template} {generate_text(100 + n, 5)}") for n in range(20)]
    items += [
        (20, question),
        (20, question),
        (21, question),
        (None, generate_text(3, 20)),
    ]
    items += enumerate(EDGE_CASE_TEXTS[:4], 30)
    contaminated = [
        (None, question),
        (1, items[4][1]),
        (1, items[4][1]),
        (2, generate_text(3, 20)),
    ]
    clean = [(1, f"{template} {generate_text(5, 5)}"), *enumerate(EDGE_CASE_TEXTS, 10)]
    assert brute_force.max_passage_jaccard(clean[0][1], items[0][1]) > 0.75
    docs = with_colliding_columns(
        documents(spark, contaminated + clean), *OUTPUT_COLUMNS
    )
    flagged = flag_contaminated(docs, make_benchmark_df(spark, items)).collect()
    assert len(flagged) == len(contaminated + clean)
    assert_colliding_columns_preserved(flagged)
    actual = {
        (row.doc_id, row.text): row.item_ids for row in flagged if row.contaminated
    }
    assert actual == dict(zip(contaminated, ([20, 21], [4], [4], [])))


def test_detects_very_long_item_from_full_copy_or_long_excerpt(spark):
    item_words = generate_text(7, 10_000).split()
    excerpts = [
        item_words,
        item_words[3333:4101],
        item_words[-512:],
        item_words[5000:5100],
        [],
    ]
    texts = [
        f"{generate_text(n, 20)} {' '.join(excerpt)} end"
        for n, excerpt in enumerate(excerpts)
    ]
    benchmark_df = make_benchmark_df(spark, [(9, " ".join(item_words))])
    overlaps = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    assert sorted(overlaps.collect()) == [
        (0, 9, 20, 1),
        (1, 9, 20 + 3584 - 3333, 1),
        (2, 9, 20, 1),
    ]


def replace_words(text: str, positions) -> str:
    return " ".join(
        f"new{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def test_detects_edited_copies_around_excerpt_length_boundary(spark):
    items = {length: generate_text(length, length) for length in (512, 513, 600)}
    # Synthetic edits. With 17 edits, only the full 600-word item meets the similarity threshold.
    texts = [
        f"{generate_text(1, 20)} {replace_words(item, range(100, 100 + 20 * n_edits, 20))} {generate_text(2, 20)}"
        for item in items.values()
        for n_edits in (13, 14, 17, 18)
    ]
    expected = {}
    for item_id, item in items.items():
        variants = (item, " ".join(item.split()[:512]), " ".join(item.split()[-512:]))
        for doc_id, text in enumerate(texts):
            if (
                best := max(
                    brute_force.max_passage_jaccard(text, variant)
                    for variant in variants
                )
            ) >= 0.75:
                expected[doc_id, item_id] = best
    assert [doc_id for doc_id, _ in expected] == [0, 1, 4, 5, 8, 9, 10]
    overlaps = find_overlaps(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, items.items())
    )
    assert_no_python_udfs(overlaps)
    actual = {(row.doc_id, row.item_id): row.similarity for row in overlaps.collect()}
    assert actual == pytest.approx(expected)


def test_detects_short_items_by_exact_match(spark):
    # These questions and texts are synthetic.
    question = "哪一支球队赢得了去年的冠军"
    clauses = "甲队先胜，乙队再胜，丙队又胜，丁队未胜，谁是冠军"
    items = [
        f"{question}？",
        "Who coached Northfield?",
        clauses,
        "Name the coach",
        "Name the team",
    ]
    texts = [
        items[0],
        f"Quiz 7: 请问{question}呢",
        "So, WHO coached\nNorthfield? Who coached Northfield?",
        f"已知{clauses}呢",
        "name the coaches, then name the coach",
        "Who coached Northfields? Rename the coach.",
        f"{question[:-1]}。Name the team",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    overlaps = find_overlaps(docs, make_benchmark_df(spark, enumerate(items)))
    assert_no_python_udfs(overlaps)
    expected = [(0, 0, 0, 1), (1, 0, 2, 1), (2, 1, 1, 1), (3, 2, 0, 1), (4, 3, 4, 1)]
    assert sorted(overlaps.collect()) == expected


def test_empty_benchmark_flags_nothing(spark):
    flagged = flag_contaminated(
        documents(spark, [(1, "text")]), make_benchmark_df(spark, [])
    )
    assert flagged.collect() == [(1, "text", False, [], None)]
