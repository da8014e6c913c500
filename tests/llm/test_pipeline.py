"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from hoopcast.llm.queries import EOS_TOKEN_ID
from hoopcast.llm.tables import SCHEMAS
from hoopcast.scratch import spool
from hoopcast.session import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    apply_random_edits,
    generate_text,
    with_colliding_columns,
)

BENCHMARK_ITEM = generate_text(1000, 30)


def write_benchmark(data_dir) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path, tokenizer_file):
    clean = {n: generate_text(n, 100) for n in range(12)} | {
        None: generate_text(12, 100)
    }
    low_quality = dict(enumerate([*EDGE_CASE_TEXTS[:4], "buy now " * 50], 100))
    duplicates = {200: clean[0], 201: apply_random_edits(clean[1], 0, 1)}
    contaminated = {300: f"{generate_text(300, 40)} {BENCHMARK_ITEM}"}
    texts = [*(clean | low_quality | duplicates | contaminated).items(), (2, clean[2])]
    rows = [(n, text, None, "a" if n else None, len(text or "")) for n, text in texts]
    docs = create_small_df(spark, rows, SCHEMAS["documents"])
    docs = with_colliding_columns(
        docs, "kept", "failures", "similarity", "size", "taken", "epoch"
    )
    input_columns, outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = spool(stage(spark, docs, write_benchmark(tmp_path)), name)
        outputs.append(docs.collect())

    *filter_outputs, mixed, tokenized = outputs
    assert [Counter(row.doc_id for row in output) for output in filter_outputs] == [
        Counter([*clean, 2, *duplicates, *contaminated]),
        Counter([*clean, *contaminated]),
        Counter([*clean]),
    ]
    assert_colliding_columns_preserved(mixed)
    assert all(row.n_chars == len(row.text) and row.taken == "mine" for row in mixed)
    word_counts = Counter(
        row.source for row in mixed for _ in brute_force.split_words(row.text)
    )
    assert word_counts == {"a": 700, None: 600}

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def compute_checksum(text: str) -> int:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, EOS_TOKEN_ID]
        return zlib.crc32(np.array(ids, "<u4").tobytes())

    expected = Counter((row.doc_id, compute_checksum(row.text)) for row in mixed)
    assert Counter((row.doc_id, row.ids_crc32) for row in tokenized) == expected


def test_handles_empty_input(spark, tmp_path):
    create_small_df(spark, [], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = corpus_pipeline.run(spark, write_benchmark(tmp_path))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.collect() == []
