"""From raw documents to token shards: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm import mixing, quality
from hoopcast.llm.columns import passthrough_struct
from hoopcast.llm.decontamination import flag_contaminated
from hoopcast.llm.near_duplicates import drop_near_duplicates
from hoopcast.llm.queries import plan_standard_mix, write_and_check_shards
from hoopcast.llm.tables import read_table, materialize_and_clean_shuffle


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null and empty texts are dropped."""
    evaluated_df = quality.apply_policy(
        quality.with_quality_metrics(_pack_columns(docs))
    )
    return _unpack_columns(evaluated_df.filter("kept"), docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per cluster. Documents without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item of the `benchmark` table. Null and empty texts are kept."""
    flagged_df = flag_contaminated(
        _pack_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_columns(flagged_df.filter("not contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document once per epoch in the mix plan, keeping its original id.

    `n_chars` is recomputed for the one copy per source that is truncated to fit the budget.
    Documents without words are dropped.
    """
    mixed_df = mixing.expand_mix(plan_standard_mix(_pack_columns(docs, "source")))
    if "n_chars" in docs.columns:
        new_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("is_cut"), new_length).otherwise(F.col("row.n_chars"))
        mixed_df = mixed_df.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return _unpack_columns(mixed_df, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token shards in shared storage and return a summary of their contents."""
    return write_and_check_shards(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply STAGES to the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
    return docs


def _pack_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and pack the rest into `row` so outputs cannot overwrite them."""
    return docs.select(
        passthrough_struct(docs, ["text"]), "doc_id", "text", *extra_cols
    )


def _unpack_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Reverse `_pack_columns`, restoring the columns of `docs`."""
    row = F.col("row").withField("text", F.col("text"))
    return packed_df.select(*(row[name].alias(name) for name in docs.columns))
