"""Licence detection by looking up digests of canonical texts.

Texts are normalized so that variants differing only in case, punctuation, line wrapping, copyright
lines, owner name or spelling share a digest. There is no fuzzy matching: any other change in
wording is treated as a different licence. Everything here runs as Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.columns import let, text_or_empty
from hoopcast.llm.license_catalog import known_licenses, long_license_digests
from hoopcast.scratch import spool

SCOPES = ("text", "paragraph", "line")
MAX_BROADCAST_DIGESTS = 200_000

# A copyright notice at the start of a line, up to "all rights reserved", a grant or the line end.
COPYRIGHT_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+"
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[\[<{])|©|\(c\) *+[0-9]{4})"
    r".*?(?=all rights reserved|(?:distributed|licen[cs]ed|published|released) under|$)"
)
# A clause number or letter at the start of a line, or at the start of a sentence in unwrapped text.
LIST_MARKER_PATTERN = (
    r"(?md)(?:^[^\p{L}\p{N}\n]*+|[.:;][ \t]++)(?:[0-9]{1,2}|[a-z])[.)][ \t]"
)
# Maps spelling variants to their canonical form, with spaces removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "organisation": "organization",
    "recognised": "recognized",
    "whilst": "while",
    "wilful": "willful",
}
# The text before and after the owner name placeholder in permissive licences, with spaces removed.
OWNER_NAME_DELIMITERS = (
    ("neitherthenameof", "northenamesof"),
    ("softwareisprovidedby", "asisand"),
    ("innoeventshall", "beliablefor"),
)
# An owner name must be short and contain no keywords that typically signal extra licence terms.
OWNER_NAME_PATTERN = (
    "(?:(?!commercial|except|forbid|maynot|must|only|prohibit|restrict|unless).){1,60}?"
)


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    broadcast_digests: int = MAX_BROADCAST_DIGESTS,
) -> DataFrame:
    """Return one row per `doc_id` with its sorted `licenses` and the widest matching `scope`.

    The full text, each paragraph and each line are looked up, which detects notices embedded in
    prose. A full-text match overrides all other matches. If nothing matches, as with null or empty
    text, `licenses` is empty and `scope` is null. Rows with the same id, including null, are treated
    as one document. `catalog` replaces the built-in catalogue and needs `license` and `text` columns,
    as returned by `read_catalog`. Its rows are ignored if `license` is null or `text` is empty
    after normalization.
    """
    if catalog is None:
        spark = docs.sparkSession
        digests = license_digests(known_licenses(spark)).union(
            long_license_digests(spark)
        )
    else:
        digests = license_digests(catalog)
    license_lookup = spool(digests, "licenses")
    if license_lookup.count() <= broadcast_digests:
        license_lookup = F.broadcast(license_lookup)
    segments = docs.select(
        "doc_id", F.inline(let(_normalize_lines(text_or_empty()), _digests_by_scope))
    )
    license_id = F.col("license")
    rank = F.col("scope_rank")
    matches = (
        segments.join(license_lookup, "digest", "left")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(license_id.isNotNull(), rank)).alias("scope_rank"),
            F.collect_set(F.when(rank == 0, license_id)).alias("as_whole"),
            F.collect_set(license_id).alias("anywhere"),
        )
    )
    licenses = F.when(rank == 0, F.col("as_whole")).otherwise(F.col("anywhere"))
    scope = F.get(F.lit(list(SCOPES)), rank)
    return matches.select(
        "doc_id", F.sort_array(licenses).alias("licenses"), scope.alias("scope")
    )


def license_digests(catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of `license` and canonical `digest` for a catalogue."""
    digests = catalog.select(
        "license", _digest(_normalize_lines(text_or_empty())).alias("digest")
    )
    return digests.dropna().filter(F.col("digest") != _digest(F.lit(""))).distinct()


def _normalize_lines(text: Column) -> Column:
    """Lowercase, strip copyright notices and list markers, and keep only alphanumerics and newlines."""
    text = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    for pattern in (COPYRIGHT_PATTERN, LIST_MARKER_PATTERN, r"[^\p{L}\p{N}\n]++"):
        text = F.regexp_replace(text, pattern, "")
    return text


def _digests_by_scope(lines: Column) -> Column:
    """Hash the full text, paragraphs and lines, tagging each digest with its index in SCOPES."""

    def hash_segments(segments: Column, scope: str) -> Column:
        rank = F.lit(SCOPES.index(scope)).alias("scope_rank")
        return F.transform(
            segments, lambda segment: F.struct(rank, _digest(segment).alias("digest"))
        )

    def needs_paragraph_digest(paragraph: Column) -> Column:
        return F.btrim(paragraph, F.lit("\n")).contains("\n") & (paragraph != lines)

    return F.concat(
        hash_segments(F.array(lines), "text"),
        hash_segments(
            F.filter(F.split(lines, "\n\n"), needs_paragraph_digest), "paragraph"
        ),
        hash_segments(F.array_distinct(F.split(lines, "\n")), "line"),
    )


def _digest(lines: Column) -> Column:
    text = F.replace(lines, F.lit("\n"), F.lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    for prefix, suffix in OWNER_NAME_DELIMITERS:
        text = F.regexp_replace(
            text, prefix + OWNER_NAME_PATTERN + suffix, prefix + suffix
        )
    return F.sha2(text, 256)
