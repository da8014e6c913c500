"""Allow or block pages by URL, using a few site rules followed by a blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.bloom import BITS_PER_KEY, MAX_BROADCAST_BLOCKS, BlockedBloomFilter
from hoopcast.llm.columns import (
    passthrough_struct,
    let,
    text_or_empty,
    with_struct_fields,
)
from hoopcast.scratch import spool

ALLOW, BLOCK = "allow", "block"
OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "canonical_url", "listed")

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host, path and query of a URL. The scheme and userinfo are optional.
URL_PARTS_PATTERN = (
    r"\A(?:[A-Za-z][A-Za-z0-9+.-]*+://)?(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
HOST_STRIP_PATTERN = r"\Awww\.|\.?(?::80|:443)?\z"
TRACKING_PARAMETER_PATTERN = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid|ref)(?:=|\z)"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_key: float = BITS_PER_KEY,
    broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` to rows with a `url`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked if and only if its canonical URL equals that of a `url` in `blocklist`. A Bloom filter
    rules out most pages without a shuffle; only possible hits are shuffled for the exact join,
    where adaptive query execution handles skewed URLs. A null URL or one without `://` has an
    empty host and path. Null and empty URLs never match the blocklist.
    """
    blocklist_keys = (
        blocklist.select(canonical_url(F.col("url")).alias("key")).dropna().distinct()
    )
    blocklist_keys = spool(blocklist_keys, "blocklist")
    url = text_or_empty("url")
    url_parts = F.struct(
        _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        canonical_url(url).alias("key"),
    )
    parsed = with_struct_fields(
        pages.select(passthrough_struct(pages, OUTPUT_COLUMNS), "url"), url_parts
    ).drop("url")
    probed = BlockedBloomFilter.build(blocklist_keys, bits_per_key).probe(
        parsed, broadcast_blocks
    )

    bloom_misses = probed.filter("not possible").withColumn("listed", F.lit(False))
    blocklist_lookup = blocklist_keys.withColumn("listed", F.lit(True)).hint(
        "shuffle_hash"
    )
    bloom_hits = (
        probed.filter("possible")
        .join(blocklist_lookup, "key", "left")
        .fillna({"listed": False})
    )

    rule = _best_matching_rule(rules, F.col("host"), F.col("path"))
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return bloom_misses.unionByName(bloom_hits).select(
        "row.*",
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], blocklist_verdict).alias("verdict"),
        F.col("key").alias("canonical_url"),
        "listed",
    )


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if the result is empty.

    Removes the scheme, userinfo, `www.`, default port, fragment, tracking parameters and duplicate
    or trailing slashes. Lowercases the host and sorts the remaining query parameters.
    """

    def normalize(trimmed_url: Column) -> Column:
        host, path, query = (
            F.regexp_extract(trimmed_url, URL_PARTS_PATTERN, group)
            for group in (1, 2, 3)
        )
        parameters = F.filter(
            F.split(query, "&"),
            lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER_PATTERN),
        )
        return F.concat(
            F.regexp_replace(_ascii_lower(host), HOST_STRIP_PATTERN, ""),
            F.regexp_replace(path, r"/(?=/|\z)", ""),
            F.regexp_replace(
                F.array_join(F.sort_array(parameters), "&"), r"\A(?!\z)", "?"
            ),
        )

    return let(let(F.trim(url), normalize), lambda text: F.when(text != "", text))


def _best_matching_rule(
    rules: Sequence[SiteRule], host: Column, path: Column
) -> Column:
    """Return the `name` and `verdict` of the highest-priority matching rule, or null if none."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    matches = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in ranked_rules
    )
    return F.coalesce(*matches, F.lit(None).cast("struct<name:string,verdict:string>"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
