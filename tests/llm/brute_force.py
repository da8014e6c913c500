"""Brute-force reference implementations that share no code with the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def without_repeats(rows: list[tuple], length: int) -> list[tuple]:
    """Deduplicate substrings and return each row's id, removed spans and remaining bytes."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for window in sliding_windows(data, length):
            first_doc_ids.setdefault(window, doc_id)
    results = []
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if doc_id is not None and first_doc_ids[window] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def find_maximal_repeats(strings: list[bytes], min_length: int) -> dict[bytes, set]:
    """Return the occurrences of each whole string and each maximal (non-extendable) repeat."""
    occurrences = {}
    for index, string in enumerate(strings):
        for start, end in combinations(range(len(string) + 1), 2):
            if end - start >= min_length:
                occurrences.setdefault(string[start:end], set()).add((index, start))

    def is_diverse(neighbours: set) -> bool:
        return len(neighbours) > 1 or b"" in neighbours

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if is_diverse({strings[n][:start][-1:] for n, start in positions})
        and is_diverse(
            {strings[n][start + len(repeat) :][:1] for n, start in positions}
        )
    }


def get_shingles(text: str | None) -> frozenset:
    tokens = tuple((text or "").encode().lower().split())
    return frozenset(sliding_windows(tokens, 5) or [tokens] if tokens else [])


def find_near_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, shingle count, connected component and keep flag. Ids must be unique."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc: low if label == high else label for doc, label in component.items()
            }
    return [
        (doc, len(shingles[doc]), component[doc], component[doc] == doc)
        for doc in shingles
    ]


def compute_quality_counts(text: str | None) -> dict:
    tokens = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 5))
    repeat_starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 5))
        if ngram_counts[ngram] > 1
    ]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len({start + i for start in repeat_starts for i in range(5)}),
        "n_stutters": len(tokens) - len(list(groupby(tokens))),
    }


def find_basic_pii(text: str | None) -> list[tuple]:
    """Return the kind, start and end of each email, IP address, card number and phone number."""

    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char in "0123456789"]

    def is_valid_card(match: str) -> bool:
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(match)))
        )
        return 14 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_valid_ipv4(match: str) -> bool:
        return all(
            len(octet.lstrip("0")) < 4 and int(octet[-3:]) < 256
            for octet in match.split(".")
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_source_targets(sizes: dict) -> dict:
    """Allocate all words across sources with cycling weights 1, 2, 3, capped at three epochs each."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: float(words_per_weight * w) for source, w in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def max_passage_jaccard(text: str | None, item: str | None) -> float:
    """Return the highest shingle Jaccard similarity between `item` and a passage of its length."""
    text_tokens, item_tokens = (
        tuple(re.findall(r"[^\W_]+", (t or "").lower())) for t in (text, item)
    )
    text_shingles = sliding_windows(text_tokens, 5)
    item_shingles = set(sliding_windows(item_tokens, 5))
    max_jaccard = 0.0
    if item_shingles.isdisjoint(text_shingles):
        return max_jaccard
    for end in range(1, len(text_shingles) + len(item_tokens)):
        passage = set(text_shingles[max(end - len(item_tokens) + 4, 0) : end])
        max_jaccard = max(
            max_jaccard, len(passage & item_shingles) / len(passage | item_shingles)
        )
    return max_jaccard
