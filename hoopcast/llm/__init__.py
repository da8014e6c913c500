"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

All operators follow these conventions unless their docstrings say otherwise:

- Null text is treated as an empty string. Empty input gives an empty result with the usual schema.
- Operators that annotate rows return one row per input row, including duplicates. Output columns
  overwrite input columns with the same names; all other columns pass through unchanged.
- Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`, so losing
  an executor only requires retrying the tasks it was running.
"""
