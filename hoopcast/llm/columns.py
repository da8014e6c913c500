"""Column expressions and struct helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SCAN_BLOCK_SIZE = 256


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a composite join key from `doc_id` and a text hash, since ids may not be unique.

    The key is a struct, so rows with a null id still match their own results in a join.
    """
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside array lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array using `merge`, starting from 0.

    Appending copies the array, so the result is built in blocks rather than element by element.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(merge(F.element_at(acc, -1), value)))

    def scan(array: Column) -> Column:
        def append_block(acc: Column, start: Column) -> Column:
            block = F.aggregate(
                F.slice(array, start, SCAN_BLOCK_SIZE), F.slice(acc, -1, 1), append
            )
            return F.concat(acc, F.slice(block, 2, SCAN_BLOCK_SIZE))

        block_starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(SCAN_BLOCK_SIZE))
        initial = F.array(F.lit(0).cast("bigint"))
        return F.slice(
            F.aggregate(block_starts, initial, append_block), 2, F.size(array)
        )

    return let(values, scan)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns. Downstream filters and projections never recompute it."""
    unpacked = F.inline(F.array(struct_col))
    return df.select("*", unpacked).drop(
        *_conflicting_columns(df, df.select(unpacked).columns)
    )


def passthrough_struct(df: DataFrame, output_cols: Sequence[str]) -> Column:
    """Pack columns not in `output_cols` into a `row` struct to avoid clashes with temporary ones."""
    replaced_names = {name.lower() for name in output_cols}
    passthrough_cols = (
        _column(df, name) for name in df.columns if name.lower() not in replaced_names
    )
    return F.struct(*passthrough_cols).alias("row")


def _conflicting_columns(df: DataFrame, names: Sequence[str]) -> list[Column]:
    return [_column(df, name) for name in df.columns if name.lower() in names]


def _column(df: DataFrame, name: str) -> Column:
    return df["`" + name.replace("`", "``") + "`"]
