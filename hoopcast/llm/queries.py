"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables."""

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm import licenses, mixing, personal_data, quality
from hoopcast.llm.decontamination import flag_contaminated
from hoopcast.llm.near_duplicates import near_duplicate_groups
from hoopcast.llm.repeats import remove_repeats
from hoopcast.llm.tables import read_table
from hoopcast.llm.token_shards import TokenShards
from hoopcast.scratch import new_output_dir

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication stats and a digest of the remaining bytes."""
    deduped_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and match closeness."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def tokenized_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards to `output_dir` and summarize the stored documents."""
    return write_and_check_shards(read_table(spark, data_dir, "documents"), output_dir)


def write_and_check_shards(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's offset, token count and checksum.

    `output_dir` defaults to a new directory on shared storage, and `tokenizer_dir` to the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    output_dir = output_dir or new_output_dir(docs.sparkSession, "tokens")
    stored_df = TokenShards.write(
        docs, output_dir, tokenizer_file, EOS_TOKEN_ID
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the quality ledger of all documents to `output_dir` and apply the current policy."""
    docs = read_table(spark, data_dir, "documents")
    ledger = quality.write_ledger(docs, output_dir or new_output_dir(spark, "quality"))
    return quality.apply_policy(ledger).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *("kept", "failures", "policy_version"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base PII kinds."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the known licenses that each document reproduces or declares."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a corpus-sized data mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", *mixing.OUTPUT_COLUMNS, "source"
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of up to 3 epochs, assigning SOURCE_WEIGHTS to the sources round-robin."""
    return mixing.plan_mix(
        docs, partial(mixing.with_cyclic_weights, cycle=SOURCE_WEIGHTS)
    )
