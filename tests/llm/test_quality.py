"""The quality ledger, its policies and their ablation. The junk texts are made up for the tests."""

import random

from hoopcast.llm import quality
from hoopcast.llm.queries import quality_verdicts
from hoopcast.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import read_rows


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é> ", "\n"], k=n)) for n in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        f"{generate_text(1, 40_000)} {generate_text(1, 500)}",
    ]
    docs = with_colliding_columns(
        documents(spark, [(None, text) for text in texts]), "n_words", "failures"
    )
    metrics_df = quality.with_quality_metrics(docs)
    assert_no_python_udfs(metrics_df)
    assert len(metrics_df.columns) == len(set(metrics_df.columns))
    rows = metrics_df.collect()
    assert [row.text for row in rows] == texts
    assert_colliding_columns_preserved(rows)
    for row in rows:
        assert (
            brute_force.compute_quality_counts(row.text).items() <= row.asDict().items()
        )


def test_each_rule_sets_its_bit_and_policies_use_stored_bitmask(spark, tmp_path):
    words = generate_text(0, 60).split()
    lines = [generate_text(seed, 4) for seed in range(1, 11)]
    failing_texts = {
        "too_short": generate_text(0, 9),
        "repeated_passages": " ".join(words + words[:10]),
        "symbol_heavy": "$ ".join(words),
        "shouting": " ".join(words).upper(),
        "exclaiming": "! ".join(words),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "broken_encoding": "� ".join(words),
        "odd_word_length": " ".join(word * 3 for word in words),
        "repeated_lines": "\nagain\n".join(lines),
        "few_letters": " 2024 ".join(words),
        "bullet_list": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    texts = [
        *failing_texts.values(),
        generate_text(0, 10),
        "\n".join(f"- {line}..." for line in lines),
        None,
    ]
    docs = documents(spark, enumerate(texts))
    ledger = quality.write_ledger(docs, str(tmp_path)).orderBy("doc_id")
    masks = [1 << bit for bit in range(len(quality.RULES))]
    assert list(failing_texts) == list(quality.RULES)
    assert [row.failures for row in ledger.collect()] == [
        *masks,
        0,
        masks[-1] + masks[-2],
        1,
    ]

    def get_rejected_ids(policy: quality.QualityPolicy) -> list[int]:
        verdicts = quality.apply_policy(ledger, policy).collect()
        return [row.doc_id for row in verdicts if not row.kept]

    assert get_rejected_ids(quality.BASE_POLICY) == [0, 1, 14]
    assert get_rejected_ids(quality.CURRENT_POLICY) == [0, 1, 2, 3, 4, 5, 6, 13, 14]


def test_ablation_counts_rejections_unique_to_each_rule(spark):
    cases = [
        *[["shouting"]] * 2,
        ["shouting", "too_short"],
        ["few_letters", "bullet_list"],
        [],
    ]
    rows = [(quality.rule_mask(rule_names), 10) for rule_names in cases]
    ledger = create_small_df(spark, rows, "failures bigint, n_words bigint")
    report = quality.ablate_rules(
        ledger, [quality.BASE_POLICY, quality.CURRENT_POLICY]
    ).collect()
    actual = {row[:2]: row[2:] for row in report}
    assert len(actual) == 2 * len(quality.RULES)
    assert actual[1, "shouting"] == (3, 0, 0) and actual[2, "shouting"] == (3, 2, 20)
    assert actual[1, "too_short"] == (1, 1, 10) and actual[2, "too_short"] == (1, 0, 0)
    assert actual[2, "bullet_list"] == (1, 1, 10) and actual[2, "exclaiming"] == (
        0,
        0,
        0,
    )


def test_verdicts_match_labels_for_documents_passing_base_rules(spark, medium_dir):
    is_good = {
        row["doc_id"]: row["quality"] == 1 for row in read_rows(medium_dir, "labels")
    }
    verdicts = quality_verdicts(spark, medium_dir).filter("not base_failed").collect()
    agreements = [
        row.kept == is_good[row.doc_id] for row in verdicts if row.doc_id in is_good
    ]
    assert sum(agreements) >= 0.99 * len(agreements) > 0


def test_handles_empty_input(spark, tmp_path):
    assert (
        quality.ablate_rules(
            quality.write_ledger(documents(spark, []), str(tmp_path))
        ).collect()
        == []
    )
