"""Readers for the input tables, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.schemas import TABLE_SCHEMAS, to_ddl


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def conform_to_schema(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Select the columns of `schema` in order, filling missing columns with typed nulls."""
    null_exprs = {
        name: f"cast(null as {dtype}) as {name}" for name, dtype in schema.items()
    }
    return df.selectExpr(
        *(name if name in df.columns else null_exprs[name] for name in schema)
    )
