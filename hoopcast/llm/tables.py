"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.scratch import spool

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` with `spool` and have Spark delete the upstream shuffle files.

    A job with several corpus-sized steps then only needs enough disk space for its largest step.
    """
    conf = df.sparkSession.conf
    original_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return spool(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, original_value)
