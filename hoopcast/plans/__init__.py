"""Predefined jobs, grouped by topic. Each takes a SparkSession and the Parquet input directory.

Jobs that write output also accept an output path, which defaults to a new directory under the
cluster's shared directory. The .sql files alongside the jobs define their expected results (see
`definitions`).
"""
