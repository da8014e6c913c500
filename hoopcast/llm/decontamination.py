"""Benchmark contamination detection, implemented entirely in Spark SQL.

Each benchmark item is assigned the largest window size that any qualifying match must span. Every
document position is fingerprinted with SimHash at the sizes in use and looked up in a multi-index
of item windows. Each hit gives a candidate start offset, and the item-length passage at that offset
is verified by weighted shingle similarity. The search does not shuffle the corpus itself.
Items shorter than one shingle are looked up by prefix and matched exactly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm import simhash
from hoopcast.llm.columns import passthrough_struct, document_key, let, text_or_empty
from hoopcast.scratch import spool
from hoopcast.session import union_tables

OUTPUT_COLUMNS = ("contaminated", "item_ids", "similarity")
TOKEN_PATTERN = r"[\p{L}\p{N}]++"
# Scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{323AF}"
)
WORD_BOUNDARY_PATTERN = (
    f"(?:(?<![^ {UNSPACED_SCRIPT_RANGES}])|(?![^ {UNSPACED_SCRIPT_RANGES}]))"
)
# Odd sizes avoid SimHash vote ties. Items longer than the largest can match on any of their windows.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47)
# A match yields one hit per window, so longer passages are deduplicated by offset before extraction.
LONG_PASSAGE_WORDS = 128
PASSAGES_SCHEMA = (
    "key struct<doc_id:bigint,text_hash:bigint>, item bigint, start int, length int, "
    "passage array<bigint>"
)
PHRASE_MATCHES_SCHEMA = (
    "key struct<doc_id:bigint,text_hash:bigint>, phrase string, start int"
)


@dataclass(frozen=True)
class OverlapSettings:
    """Match thresholds and search limits for benchmark overlap detection.

    Every window within Hamming distance `radius` of an item window is verified. Exact copies are
    always found, and a larger radius improves recall for edited ones. At most `broadcast_rows` index
    rows (about 60 bytes each) are broadcast at once; larger benchmarks take multiple passes.

    Every item is verified in full. Items longer than `excerpt_words` are also split into excerpts
    of that length with 50% overlap to detect partial quotations.

    Items with fewer words than a shingle must match exactly and have at least `min_letters` letters
    and digits. Otherwise an item such as "yes" would flag every document containing that word.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 7
    broadcast_rows: int = 1_000_000
    excerpt_words: int = 512
    min_letters: int = 12


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the best match per document and item: `doc_id`, `item_id`, `start` and `similarity`.

    Words are lowercased alphanumeric tokens, and `start` is a zero-based word offset. Similarity is
    the weighted Jaccard index of the distinct shingles. Shingles that occur in many items are
    down-weighted, so shared templates contribute little. Items with fewer words than one shingle
    require an exact match, and never match if they are null or shorter than `min_letters`. Duplicate
    rows in either input count once. If an item id has several texts or excerpts, the best match
    is used.
    """
    overlaps = _find_overlaps_by_key(docs, benchmark, settings)
    return overlaps.select("key.doc_id", "item_id", "start", "similarity")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Add `contaminated`, the sorted `item_ids` from `find_overlaps`, and the maximum `similarity`.

    Clean documents get empty `item_ids` and a null `similarity`. Null or empty text is always clean.
    """
    overlaps = _find_overlaps_by_key(docs, benchmark, settings).groupBy("key")
    overlaps = overlaps.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("similarity"),
    )
    keyed_docs = docs.select(
        passthrough_struct(docs, OUTPUT_COLUMNS), document_key().alias("key")
    )
    return keyed_docs.join(spool(overlaps, "overlaps"), "key", "left").select(
        "row.*",
        F.col("similarity").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "similarity",
    )


def _find_overlaps_by_key(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    full_items = benchmark.select("item_id", _word_hashes().alias("words"))
    full_items = spool(
        full_items.filter(F.size("words") >= settings.shingle_words), "whole-items"
    )
    variants = F.array_append(
        _split_into_excerpts(F.col("words"), settings.excerpt_words), F.col("words")
    )
    items = full_items.select("item_id", F.explode(variants).alias("words")).distinct()
    items = spool(items.withColumn("item", F.xxhash64("words")), "items")
    unique_items = spool(items.select("item", "words").distinct(), "wordings")

    windows = spool(_fingerprint_item_windows(unique_items, settings), "item-windows")
    counts_by_size = dict(windows.groupBy("size").count().collect())
    n_index_rows = (
        sum(counts_by_size.values())
        * simhash.NUM_BLOCKS
        * len(simhash.flip_masks(settings.radius))
    )
    n_passes = math.ceil(n_index_rows / settings.broadcast_rows)
    pass_id = F.pmod(F.xxhash64("item", "offset"), F.lit(n_passes))
    pass_results = (
        _find_candidate_passages(
            docs, windows.filter(pass_id == i), sorted(counts_by_size), settings.radius
        )
        for i in range(n_passes)
    )
    passages = _prefilter_passages(
        union_tables(docs.sparkSession, pass_results, PASSAGES_SCHEMA),
        unique_items,
        settings,
    ).distinct()
    if not unique_items.filter(F.size("words") > LONG_PASSAGE_WORDS).isEmpty():
        passages = _with_long_passages(
            spool(passages, "passages"), docs, unique_items, settings
        )

    shingles = spool(
        _weighted_shingles(unique_items, full_items, settings), "item-shingles"
    )
    similarity = let(
        _shingles(F.col("passage"), settings.shingle_words), _weighted_jaccard
    )
    best_matches = (
        passages.join(shingles, "item")
        .groupBy("key", "item")
        .agg(F.min(F.struct((-similarity).alias("loss"), "start")).alias("best"))
        .filter(-F.col("best.loss") >= settings.min_similarity)
    )
    return (
        best_matches.join(items.select("item", "item_id"), "item")
        .select("key", "item_id", "best")
        .unionByName(_find_exact_matches(docs, benchmark, settings))
        .groupBy("key", "item_id")
        .agg(F.min("best").alias("best"))
        .select(
            "key", "item_id", "best.start", (-F.col("best.loss")).alias("similarity")
        )
    )


def _find_exact_matches(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return `key`, `item_id` and `best` for exact matches of items that shingling can miss.

    These items are shorter than a shingle, or start or end in a script without spaces, where
    surrounding text merges into the first or last token.
    """
    phrase = F.col("phrase")
    n_spaces = F.regexp_count(phrase, F.lit(" "))
    needs_exact_match = (n_spaces + 1 < settings.shingle_words) | phrase.rlike(
        f"^[{UNSPACED_SCRIPT_RANGES}]|[{UNSPACED_SCRIPT_RANGES}]$"
    )
    items = benchmark.select("item_id", F.array_join(_tokenize(), " ").alias("phrase"))
    items = items.filter(
        needs_exact_match & (F.length(phrase) - n_spaces >= settings.min_letters)
    )
    phrases = items.select("phrase").distinct()
    n_passes = math.ceil(phrases.count() / settings.broadcast_rows)
    pass_id = F.pmod(F.xxhash64(phrase), F.lit(n_passes))
    pass_results = (
        _find_phrase_starts(docs, phrases.filter(pass_id == i), settings.min_letters)
        for i in range(n_passes)
    )
    matches = union_tables(docs.sparkSession, pass_results, PHRASE_MATCHES_SCHEMA).join(
        items, "phrase"
    )
    best = F.struct(F.lit(-1.0).alias("loss"), "start")
    return matches.select("key", "item_id", best.alias("best"))


def _find_phrase_starts(
    docs: DataFrame, phrases: DataFrame, prefix_length: int
) -> DataFrame:
    """Find the word offset of the first occurrence of each `phrase` in each document.

    Every phrase must have at least `prefix_length` characters.
    """
    index = phrases.withColumn("probe", F.substring("phrase", 1, prefix_length))
    probes = F.regexp_extract_all(
        "line", F.lit(f"{WORD_BOUNDARY_PATTERN}(?=([^ ].{{{prefix_length - 1}}}))"), 1
    )
    parts = F.split(
        "line",
        F.concat(F.lit(WORD_BOUNDARY_PATTERN), "phrase", F.lit(WORD_BOUNDARY_PATTERN)),
        2,
    )
    return (
        docs.select(
            document_key().alias("key"), F.array_join(_tokenize(), " ").alias("line")
        )
        .withColumn("probe", F.explode(F.array_distinct(probes)))
        .join(F.broadcast(index), "probe")
        .filter(F.contains("line", "phrase") & (F.size(parts) == 2))
        .select("key", "phrase", F.regexp_count(parts[0], F.lit(" ")).alias("start"))
    )


def _split_into_excerpts(words: Column, length: int) -> Column:
    """Split `words` into excerpts of `length` words with 50% overlap.

    The final excerpt ends at the last word. Shorter input is returned as a single excerpt.
    """
    last_start = F.greatest(F.size(words) - length, F.lit(0))
    starts = F.array_union(
        F.sequence(F.lit(0), last_start, F.lit(math.ceil(length / 2))),
        F.array(last_start),
    )
    return F.transform(starts, lambda start: F.slice(words, start + 1, length))


def _fingerprint_item_windows(
    unique_items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return the `fingerprint`, `size` and `offset` of every window of each `item`."""
    length = F.size("words")
    threshold = settings.min_similarity
    # A passage can omit this many words from one end of the item and still meet the threshold.
    max_missing = F.floor(
        (length - settings.shingle_words + 1) * (1 - threshold) / (1 + threshold)
    )
    window_size = F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size <= length - max_missing)
    )
    windows = unique_items.select(
        "item",
        length.alias("item_length"),
        window_size.alias("size"),
        _pad_words(F.col("words")).alias("words"),
    ).withColumn("position", F.explode(F.expr("sequence(0, item_length - size)")))
    return simhash.with_fingerprints(windows, WINDOW_SIZES).select(
        "item",
        "item_length",
        "size",
        F.col("position").alias("offset"),
        _fingerprint_of_size(WINDOW_SIZES).alias("fingerprint"),
    )


def _find_candidate_passages(
    docs: DataFrame, windows: DataFrame, sizes: Sequence[int], radius: int
) -> DataFrame:
    """Find passages containing a window within Hamming distance `radius` of an item window.

    For items longer than LONG_PASSAGE_WORDS, only the span is returned and `passage` is null.
    """
    keys = simhash.index_keys(F.col("fingerprint"), F.col("size"), radius)
    index = windows.withColumn("probe", F.explode(keys))
    hashed_docs = docs.select(
        document_key().alias("key"), _pad_words(_word_hashes()).alias("words")
    )
    positions = F.sequence(F.lit(0), F.size("words") - WINDOW_SIZES[-1])
    probes = [
        key
        for n in sizes
        for key in simhash.probe_keys(F.col(f"fingerprint_{n}"), F.lit(n))
    ]
    hamming_distance = F.bit_count(
        _fingerprint_of_size(sizes).bitwiseXOR(F.col("fingerprint"))
    )
    start = F.greatest(F.expr("position - offset"), F.lit(0))
    end = F.least(
        F.expr("position - offset + item_length"), F.size("words") - WINDOW_SIZES[-1]
    )
    is_short = F.col("item_length") <= LONG_PASSAGE_WORDS
    return (
        simhash.with_fingerprints(
            hashed_docs.withColumn("position", F.explode(positions)), sizes
        )
        .withColumn("probe", F.explode(F.array(*probes)))
        .join(F.broadcast(index), "probe")
        .filter(hamming_distance <= radius)
        .select(
            "key",
            "item",
            start.alias("start"),
            (end - start).alias("length"),
            F.when(is_short, F.slice("words", start + 1, end - start)).alias("passage"),
        )
    )


def _with_long_passages(
    passages: DataFrame,
    docs: DataFrame,
    unique_items: DataFrame,
    settings: OverlapSettings,
) -> DataFrame:
    """Extract and prefilter the deduplicated `passages` whose `passage` is still null."""
    spans = F.collect_list(F.struct("item", "start", "length")).alias("places")
    spans_by_doc = passages.filter(F.isnull("passage")).groupBy("key").agg(spans)
    candidate_docs = docs.select(document_key().alias("key"), "text").join(
        spans_by_doc, "key"
    )
    long_passages = (
        candidate_docs.select("key", "places", _word_hashes().alias("words"))
        .select("key", F.inline("places"), "words")
        .withColumn("passage", F.slice("words", F.col("start") + 1, F.col("length")))
        .drop("words")
    )
    return passages.filter(F.isnotnull("passage")).unionByName(
        _prefilter_passages(long_passages, unique_items, settings)
    )


def _prefilter_passages(
    passages: DataFrame, unique_items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Filter out passages with too many words absent from their item, before the shuffle.

    After the first `shingle_words - 1` positions, each such word ends a distinct shingle that is not
    in the item. A passage cannot match if these exceed `1 - min_similarity` of its shingles, so the
    filter has no false negatives.
    """
    if (
        unique_items.agg(F.sum(F.size("words"))).first()[0] or 0
    ) <= settings.broadcast_rows:
        unique_items = F.broadcast(unique_items)
    n_prefix_words = settings.shingle_words - 1
    min_unmatched = F.size(F.array_except("passage", "words")) - n_prefix_words
    unmatched_limit = F.ceil(
        (1 - settings.min_similarity) * (F.size("passage") - n_prefix_words)
    )
    may_match = F.isnull("passage") | (min_unmatched <= unmatched_limit)
    return passages.join(unique_items, "item").filter(may_match).drop("words")


def _weighted_shingles(
    unique_items: DataFrame, full_items: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return the `shingles` of each `item`, grouped by weight. Those unique to an item have weight 1.

    Frequencies are computed from `full_items` only, since overlapping excerpts would inflate them.
    """
    shingle = F.explode(_shingles(F.col("words"), settings.shingle_words)).alias(
        "shingle"
    )
    occurrences = full_items.select("words").distinct().select(shingle)
    weights = occurrences.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count("*")))).alias("weight")
    )
    item_shingles = unique_items.select("item", shingle).join(weights, "shingle")
    groups = item_shingles.groupBy("item", "weight").agg(
        F.collect_list("shingle").alias("members")
    )
    entries = F.sort_array(F.collect_list(F.struct("weight", "members")))
    return groups.groupBy("item").agg(entries.alias("shingles"))


def _weighted_jaccard(passage_shingles: Column) -> Column:
    """Compute the weighted Jaccard similarity of `passage_shingles` and the item's `shingles`.

    Shingles absent from the item have weight 1.
    """

    def count_shingles(group: Column) -> Column:
        n_total = F.size(group["members"])
        n_shared = F.size(F.array_intersect(passage_shingles, group["members"]))
        return F.struct(
            group["weight"].alias("weight"),
            n_total.alias("own"),
            n_shared.alias("shared"),
        )

    def sum_weights(groups: Column, count_field: str) -> Column:
        return F.aggregate(
            groups, F.lit(0.0), lambda acc, g: acc + g["weight"] * g[count_field]
        )

    def compute_similarity(groups: Column) -> Column:
        n_unmatched = F.aggregate(
            groups, F.size(passage_shingles), lambda acc, g: acc - g["shared"]
        )
        return sum_weights(groups, "shared") / (
            sum_weights(groups, "own") + n_unmatched
        )

    return let(F.transform("shingles", count_shingles), compute_similarity)


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TOKEN_PATTERN), 0)


def _word_hashes() -> Column:
    return F.transform(_tokenize(), lambda token: F.xxhash64(token))


def _pad_words(words: Column) -> Column:
    """Right-pad `words` with zeros so the largest window fits at every position."""
    return F.concat(words, F.array_repeat(F.lit(0).cast("bigint"), WINDOW_SIZES[-1]))


def _shingles(words: Column, length: int) -> Column:
    start_words = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    hashes = F.transform(
        start_words, lambda _, i: F.xxhash64(*(words[i + n] for n in range(length)))
    )
    return F.array_distinct(hashes)


def _fingerprint_of_size(sizes: Sequence[int]) -> Column:
    when_clauses = " ".join(f"when {size} then fingerprint_{size}" for size in sizes)
    return F.expr(f"case size {when_clauses} end")
