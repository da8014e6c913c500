"""Tests for tokenization, the wavelet matrix and token shard storage."""

import os
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopcast.llm import tokenizing
from hoopcast.llm.token_shards import TokenShards
from hoopcast.llm.wavelet_matrix import Shard, WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_documents,
    with_colliding_columns,
)

END_ID = 2
FRAGMENTS = [" ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85"]
FRAGMENTS += ["\u2028", "\u180e", "\ufeff", "\0"]
FRAGMENTS += ["the", "é", "🏀", "'s", "'", "ll", "12", ".", "<|endoftext|>", "<|end"]


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 1, 2, 255, 256, 50_256, 70_000]), max_size=200))
def test_access_rank_and_select_match_input_sequence(tokens):
    ids = np.array(tokens, np.uint32)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(len(ids))).tolist()
        == tokens
    )
    for token in (-1, 0, 2, 3, 256, 70_000, 2**20):
        ranks = matrix.rank(token, np.arange(len(ids) + 1))
        assert ranks.tolist() == [0, *np.cumsum(ids == token)]
        positions = matrix.select(token, np.arange(matrix.count(token)))
        assert positions.tolist() == np.flatnonzero(ids == token).tolist()


def test_rejects_corrupt_shard():
    tokens = WaveletMatrix.build(np.arange(500, dtype=np.uint32))
    content = Shard(np.ma.masked_array([7]), np.array([500]), tokens).to_bytes()
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(content[:-1] + bytes([content[-1] ^ 1]))
    with pytest.raises(ValueError, match="Not a token shard"):
        Shard.from_bytes(content[1:])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "CACHED_WORDS", 10)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=9).map("".join), max_size=5
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            list(map(ids_of, encoder.encode(pa.array(texts, pa.string())))) == expected
        )

    assert_matches_tokenizer()


def test_shards_store_all_token_ids_in_order_and_support_queries(
    spark, tmp_path, small_dir, tokenizer_file
):
    rows = [
        (-5, "<|endoftext|> #"),
        *read_sample_documents(small_dir)[:40],
        *enumerate(EDGE_CASE_TEXTS, 500),
    ]
    rows += [
        (600, generate_text(0, 20_000)),
        (2**62 + 1, "twice"),
        (2**62 + 1, "twice"),
        (None, "no id #"),
    ]
    tokenizer, expected, stream = Tokenizer.from_file(tokenizer_file), [], []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        expected.append((doc_id, len(stream), len(ids), ids))
        stream += ids

    output_dir = str(tmp_path / "with space")
    docs = with_colliding_columns(
        documents(spark, reversed(rows)), "start"
    ).repartition(4)
    TokenShards.write(docs, output_dir, tokenizer_file, END_ID, shard_tokens=5000)
    Path(output_dir, "shards", "left-by-a-lost-task.wm").write_bytes(
        b"made up for the test"
    )
    with pytest.raises(FileExistsError):
        TokenShards.write(docs, output_dir, tokenizer_file, END_ID)
    shards = TokenShards.open(spark, output_dir)

    stored = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [(*row[:3], ids_of(row.ids)) for row in stored] == expected
    files = shards.manifest.collect()
    assert len(files) > 3 and sum(file.n_bytes for file in files) < 2 * len(stream)
    token_slice = shards.tokens_between(4000, 12_000).collect()
    assert sorted(token_slice) == list(enumerate(stream))[4000:12_000]
    assert dict(shards.count([2, 262, 99_999]).collect()) == {
        token: stream.count(token) for token in (2, 262, 99_999)
    }
    assert sorted(shards.occurrences(END_ID).collect()) == [
        (start + offset, doc_id, offset)
        for doc_id, start, _, ids in expected
        for offset, token in enumerate(ids)
        if token == END_ID
    ]


def test_word_is_cached_once_regardless_of_following_text():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(
        encoding="utf-8"
    )
    encoder = tokenizing.TextEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    words = ["court", "basket", "guard", "foul"]
    punctuation = ".,!?"
    texts = [
        f" {first}{mark}\n{second}"
        for first in words
        for second in words
        for mark in punctuation
    ]
    encoder.encode(pa.array(texts))
    assert len(encoder._known) == 2 * len(words) + len(punctuation)

    parts = ["a", "Z", "é", "'", "re", "7", ".", "\n", "\r", "\xa0", " x", "`", "["]
    texts = list(map("".join, product(parts, repeat=4)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(ids_of, encoder.encode(pa.array(texts)))) == expected
