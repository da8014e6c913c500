"""Quality filtering: metrics are computed once, and policies evaluate a stored failure bitmask.

Changing a policy or ablating a rule then reads one integer per document from the quality ledger.
Everything here runs as Spark SQL expressions, and only the reports require a shuffle.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.columns import (
    WORD_PATTERN,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

REPEAT_WINDOW = 5

# Failure condition per rule. Append only: a rule's position is its bit index in stored ledgers.
RULES = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "exclaiming": "100 * n_exclamations > 50 * n_words",
    "stuttering": "100 * n_stutters > 40 * n_words",
    "broken_encoding": "100 * n_broken > word_chars",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "few_letters": "100 * n_letterless_words > 20 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
}

# Metrics that count regex matches.
PATTERN_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_exclamations": "!",
    "n_broken": r"[\x00-\x08\x0E-\x1F�]",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
}
BULLET_LINE_PATTERN = r"\A\s*+[-*•‣▪]\s"
ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*+\z"


def rule_mask(names: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """Reject a document that fails a `fatal` rule, or more than `tolerated` of the `warnings`."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        n_warnings = F.bit_count(failures.bitwiseAND(rule_mask(self.warnings)))
        return (failures.bitwiseAND(rule_mask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = QualityPolicy(version=1, fatal=("too_short", "repeated_passages"))
CURRENT_POLICY = QualityPolicy(
    version=2,
    fatal=BASE_POLICY.fatal
    + ("symbol_heavy", "shouting", "exclaiming", "stuttering", "broken_encoding"),
    warnings=(
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "bullet_list",
        "cut_off_lines",
    ),
    tolerated=1,
)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for each full `text`, and a `failures` bitmask of the failed rules.

    A null or empty text has 0 for every metric and fails only `too_short`.
    """
    bits = (
        F.when(F.expr(rule), rule_mask([name])).otherwise(0)
        for name, rule in RULES.items()
    )
    failures = reduce(Column.bitwiseOR, bits, F.lit(0).cast("bigint"))
    return with_struct_fields(docs, _text_metrics(text_or_empty())).withColumn(
        "failures", failures
    )


def write_ledger(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write `doc_id`, the metrics and `failures` to a new `<output_dir>/quality_ledger` dataset."""
    ledger = with_quality_metrics(docs.select("doc_id", "text")).drop("text")
    path = f"{output_dir}/quality_ledger"
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the `kept` flag and the `policy_version` used to compute it."""
    policy_cols = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(policy_cols)


def ablate_rules(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (CURRENT_POLICY,)
) -> DataFrame:
    """Per policy and rule, count failures and the documents and words recovered without the rule."""
    failure_counts = ledger.groupBy("failures").agg(
        F.count("*").alias("n_documents"), F.sum("n_words").alias("n_words")
    )
    failures = F.col("failures")
    ablations = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            (failures.bitwiseAND(rule_mask([rule])) != 0).alias("fails"),
            (
                policy.keeps(failures.bitwiseAND(~rule_mask([rule])))
                & ~policy.keeps(failures)
            ).alias("rescued"),
        )
        for policy in policies
        for rule in RULES
    )
    return (
        failure_counts.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(fails, n_documents, 0))").alias("n_failed"),
            F.expr("sum(if(rescued, n_documents, 0))").alias("n_rescued"),
            F.expr("sum(if(rescued, n_words, 0))").alias("words_rescued"),
        )
    )


def _text_metrics(text: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.concat_ws("", tokens)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_stutters": F.size(
                F.filter(tokens, lambda word, i: word == F.get(tokens, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE_PATTERN))
            ),
            **{
                name: F.regexp_count(text, F.lit(p))
                for name, p in PATTERN_COUNTS.items()
            },
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        F.struct(split_words(text).alias("words"), lines.alias("lines")),
        compute_metrics,
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by duplicate n-grams in the text, where n is REPEAT_WINDOW."""

    def count_covered_words(starts: Column) -> Column:
        # The first start has a null predecessor, which `least` ignores.
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def keep_duplicates(keys: Column) -> Column:
            return F.filter(
                sorted_entries,
                lambda _, i: keys[i].isin(F.get(keys, i - 1), F.get(keys, i + 1)),
            )

        keys = F.transform(
            sorted_entries, lambda entry: F.substring_index(entry, "\t", 1)
        )
        starts = F.transform(
            let(keys, keep_duplicates), lambda x: F.substring_index(x, "\t", -1)
        )
        return F.sort_array(starts.cast("array<int>"))

    def count_from_ngrams(ngrams: Column) -> Column:
        # Append the start index to each n-gram, since strings sort much faster than structs.
        indexed = F.transform(
            ngrams, lambda ngram, i: F.concat(ngram, F.lit("\t"), i.cast("string"))
        )
        n_covered = let(
            let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    start_tokens = F.slice(
        tokens, 1, F.greatest(F.size(tokens) - REPEAT_WINDOW + 1, F.lit(0))
    )
    ngrams = F.transform(
        start_tokens,
        lambda _, i: F.concat_ws(" ", F.slice(tokens, i + 1, REPEAT_WINDOW)),
    )
    return let(ngrams, count_from_ngrams)
