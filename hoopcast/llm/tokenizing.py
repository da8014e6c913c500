"""Tokenize texts with the `tokenizers` library, caching the token IDs of repeated words."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from hoopcast.llm.arrays import lengths_to_offsets

TOKEN_TYPE = np.dtype("<u4")
CACHED_WORDS = 500_000
WORDS_PER_CALL = 256
# Matches any character that at least one regex engine treats as whitespace (RE2 syntax).
WHITESPACE_PATTERN = r"[\x09-\x0D\x1C-\x20\x85\pZ\x{180E}]"
# Words that a byte-level pre-tokenizer never splits, and the character it substitutes for a space.
ASCII_WORD_PATTERN = r"\A ?[A-Za-z]+\z"
BPE_SPACE_MARKER = "\u0120"


class TextEncoder:
    """Encodes texts to TOKEN_TYPE bytes matching `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level BPE tokenizer never merges across the start of a word, so words can be encoded
    independently and cached. Other tokenizers, and texts with ambiguous word boundaries, fall back
    to encoding the full text.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._is_wordwise = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
            and model.get("type") == "BPE"
            and not any(
                map(model.get, ("continuing_subword_prefix", "end_of_word_suffix"))
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )
        added_token_patterns = (
            re.escape(token["content"]) for token in config["added_tokens"]
        )
        self._in_doubt = "|".join(
            [rf" (?:{WHITESPACE_PATTERN}|\z)", *added_token_patterns]
        )
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit("\n")
        self._known: dict[bytes, bytes] = {}
        # A byte-level token has one character per byte of input text.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each text. `texts` must not contain nulls."""
        if not self._is_wordwise:
            return self._encode_whole(texts.to_pylist())
        fallback_mask = pc.match_substring_regex(texts, self._in_doubt)
        fallback_ids = iter(self._encode_whole(texts.filter(fallback_mask).to_pylist()))
        fast_path_ids = iter(
            self._encode_by_word(texts.filter(pc.invert(fallback_mask)))
        )
        return [
            next(fallback_ids if use_fallback else fast_path_ids)
            for use_fallback in fallback_mask.to_pylist()
        ]

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(self._ids(text), TOKEN_TYPE).tobytes() for text in texts]

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words_by_text = _split_words(texts)
        words = words_by_text.values.dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        ids_by_text = pa.ListArray.from_arrays(
            words_by_text.offsets, encoded.take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of distinct `words`, encoding only the cache misses."""
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), CACHED_WORDS // 2))
        keys = words.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(map(self._known.get, keys), object, len(keys))
        misses = np.flatnonzero(~encoded.astype(bool))
        is_ascii_word = np.array(
            pc.match_substring_regex(words.take(misses), ASCII_WORD_PATTERN), bool
        )
        for indices, encode_fn in (
            (misses[is_ascii_word], self._plain_ids),
            (misses[~is_ascii_word], self._word_ids),
        ):
            encoded[indices] = self._learn(keys[indices].tolist(), encode_fn)
        return pa.array(encoded, pa.binary())

    def _learn(
        self, words: list[bytes], encode_fn: Callable[[list[bytes]], list[int]]
    ) -> np.ndarray:
        """Encode `words` in batches, then cache and return each word's token IDs."""
        batches = (
            words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)
        )
        token_ids = np.fromiter(
            chain.from_iterable(map(encode_fn, batches)), TOKEN_TYPE
        )
        token_ends = np.append(0, np.cumsum(self._token_bytes[token_ids]))
        offsets = np.searchsorted(token_ends, lengths_to_offsets(map(len, words)))
        offsets = (offsets * TOKEN_TYPE.itemsize).tolist()
        packed = token_ids.tobytes()
        encoded = np.fromiter(
            map(packed.__getitem__, map(slice, offsets, offsets[1:])), object
        )
        self._known.update(zip(words, encoded))
        return encoded

    def _plain_ids(self, words: list[bytes]) -> list[int]:
        """Encode ASCII-letter words with BPE merges only, as they need no regex pre-tokenization."""
        lines = b"\n".join(words).decode().replace(" ", BPE_SPACE_MARKER)
        return self._merger.encode_batch_fast([lines], add_special_tokens=False)[0].ids

    def _word_ids(self, words: list[bytes]) -> list[int]:
        """Encode words with the full tokenizer, concatenating those that a space separates.

        0xFF is a safe delimiter because it never occurs in UTF-8.
        """
        phrases = b"\xff".join(words).replace(b"\xff ", b" ").split(b"\xff")
        return self._ids(list(map(bytes.decode, phrases)), is_pretokenized=True)

    def _ids(self, text: str | list[str], **options: bool) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False, **options
        )[0].ids


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text's bytes only at boundaries where a byte-level pre-tokenizer always splits.

    Splits occur before a space (every space must be followed by a word), after an ASCII letter
    followed by an ASCII non-letter, and between a single newline and a letter. A word therefore
    has the same cache key regardless of the punctuation or line that follows it.
    """
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    content = b"".join(texts.cast(pa.large_binary()).to_pylist())
    codes = np.frombuffer(content, np.uint8)
    is_letter = (codes | 0x20) - np.uint8(ord("a")) < 26
    is_visible = codes - np.uint8(ord("!")) <= ord("~") - ord("!")
    is_boundary = np.append(codes == ord(" "), True)
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
    is_boundary[2:-1] |= is_visible[:-2] & (codes[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.ListArray.from_arrays(
        word_offsets.searchsorted(text_offsets).astype(np.int32), words
    )
