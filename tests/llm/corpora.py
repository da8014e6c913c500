"""Small corpora. All their words are made up for the tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Éclair ÉCLAIR éclair İstanbul ß",
    "no\u00a0break and\u2003wide spaces\x1cstay inside words",
    "🏀 astral 𝒜 letters 🏀\r\nwindows line\r\n\r\nwindows line\r\n",
    "nul\x00byte",
]
# Column names that the operators use internally.
INTERNAL_COLUMNS = (
    "row",
    "key",
    "words",
    "position",
    "bucket",
    "count",
    "block",
    "node",
    "a.b",
)
SYLLABLES = (
    "ba",
    "dé",
    "ki",
    "lo",
    "mu",
    "ner",
    "ø",
    "pa",
    "rit",
    "so",
    "tu",
    "ven",
    "wa",
    "zi",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced or dropped."""
    rng, words = random.Random(seed), text.split(" ")
    for index in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[index : index + 1] = rng.choice([[], ["the"], [f"new{seed}x{index}"]])
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` pairs."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def read_sample_documents(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_colliding_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the internal columns and `output_columns`."""
    return df.withColumns(
        dict.fromkeys((*INTERNAL_COLUMNS, *output_columns), F.lit("mine"))
    )


def assert_colliding_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in INTERNAL_COLUMNS} == {"mine"}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("EvalPython", "InPandas", "InArrow"))
