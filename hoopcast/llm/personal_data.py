"""Detect and redact personal data (PII).

A regex finds candidate spans, a validator checks them, and context words raise or lower their
scores. Everything runs as row-level Spark SQL expressions, so there is no shuffle. The patterns are
possessive and anchored at the start of a character run, keeping matching linear on very long texts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopcast.llm.checksums import (
    extract_digits,
    passes_luhn,
    passes_mod97,
    passes_routing_check,
)
from hoopcast.llm.columns import let, array_scan, text_or_empty, with_struct_fields

FINDING_FIELDS = ("kind", "start", "end", "score")
MIN_SCORE = 50
CONTEXT_CHARS = 40
CONTEXT_SCORE_ADJUSTMENT = 30
# Words suggesting that a nearby number is not personal data.
NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    A match of the Java regex `pattern` that passes the `confirm` validator gets a base `score` out
    of 100, which is then adjusted for context. `needs` is a cheap prefilter pattern that every
    match must contain; texts without it are skipped.
    """

    kind: str
    pattern: str
    score: int
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = lambda match: F.lit(True)
    needs: str = "[0-9]"


def _digit_count_between(match: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(extract_digits(match)).between(min_digits, max_digits)


# High-confidence formats: context never lowers their score below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=90,
        context=("contact", "e-mail", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=80,
        context=("address", "client", "host", "ip", "login"),
        confirm=lambda match: match.rlike(
            r"\A(?:0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|\z)){4}"
        ),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        score=80,
        context=("amex", "card", "credit", "debit", "mastercard", "visa"),
        confirm=lambda match: _digit_count_between(match, 14, 19) & passes_luhn(match),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        score=80,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
        confirm=lambda match: _digit_count_between(match, 10, 15),
    ),
)
# Context-dependent formats. Those with a base score below MIN_SCORE need a nearby context word.
CONTEXT_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        score=70,
        context=("account", "bank", "iban", "transfer"),
        confirm=passes_mod97,
    ),
    Recognizer(
        "short_card",
        r"(?<![0-9][ -]?)[0-9](?:[ -]?[0-9]){11,12}(?![ -]?[0-9])",
        score=30,
        context=("card", "credit", "debit", "maestro", "visa"),
        confirm=passes_luhn,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        score=25,
        context=("aba", "routing", "transit"),
        confirm=passes_routing_check,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=35,
        context=("social security", "ssn", "taxpayer"),
        confirm=lambda match: ~match.rlike(r"\A(?:000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][ .-]?)(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=35,
        context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recognizer(
        "credential",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+",
        score=25,
        context=("bearer", "key", "password", "secret", "token"),
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + CONTEXT_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Add `findings`: the `kind`, `start`, `end` and `score` of each PII span in the full `text`.

    Offsets are zero-based code point positions and `end` is exclusive. Matches of one kind are
    leftmost and non-overlapping, and a match that fails validation is dropped entirely. Different
    kinds may overlap. Findings are sorted by start, then by the order of `recognizers`. A null text
    has no findings.
    """
    text = text_or_empty()
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        spans_by_prefilter.setdefault(recognizer.needs, []).append(
            _scored_spans(text, recognizer, rank)
        )
    candidates = F.concat(
        *(
            F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(F.array())
            for prefilter, spans in spans_by_prefilter.items()
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    findings = F.transform(
        accepted,
        lambda span: F.struct(*(span[name].alias(name) for name in FINDING_FIELDS)),
    )
    return with_struct_fields(docs, F.struct(findings.alias("findings")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the `findings` in `text` with a tag such as `[EMAIL]`.

    A finding contained in an earlier one gets no separate tag. Texts without findings, including
    null texts, are unchanged.
    """
    findings = F.col("findings")

    def redact_text(inputs: Column) -> Column:
        chars = inputs["chars"]
        running_max_end = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.concat_ws(
                "", F.slice(chars, (start + 1).cast("int"), length.cast("int"))
            )

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(running_max_end, i - 1), F.lit(0))
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["end"] > prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        tail = slice_text(F.element_at(running_max_end, -1), F.size(chars))
        return F.concat_ws("", F.transform(findings, redact_segment), tail)

    running_max_end = array_scan(findings["end"], F.greatest)
    inputs = F.struct(
        F.split("text", "").alias("chars"), running_max_end.alias("reach")
    )
    text = F.when(F.size(findings) > 0, let(inputs, redact_text)).otherwise(
        F.col("text")
    )
    return docs.withColumn("text", text)


def _scored_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a span for every match, with a null score if the match fails validation.

    Spark returns matches without offsets. Splitting on the same pattern gives the gaps between
    matches, which are used to compute the offsets and extract the surrounding context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            context_chars = F.lit(CONTEXT_CHARS)
            context = F.concat_ws(
                " ",
                F.substr(gaps[i], -context_chars),
                F.left(gaps[i + 1], context_chars),
            )
            context_sign = _contains_any_term(
                context, recognizer.context
            ) - _contains_any_term(context, NEGATIVE_CONTEXT_WORDS)
            score = F.least(
                recognizer.score + CONTEXT_SCORE_ADJUSTMENT * context_sign, F.lit(100)
            )
            return F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(recognizer.kind).alias("kind"),
                end.alias("end"),
                F.when(recognizer.confirm(matches[i]), score).alias("score"),
            )

        strides = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            array_scan(strides, lambda acc, stride: acc + stride), build_span
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _contains_any_term(text: Column, terms: Sequence[str]) -> Column:
    """Return 1 if `text` contains any of `terms` as a whole word, ignoring case, else 0."""
    if not terms:
        return F.lit(0)
    alternation = "|".join(rf"\Q{term}\E" for term in terms)
    return text.rlike(rf"(?i)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
