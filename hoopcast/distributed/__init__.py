"""Skew-tolerant joins, running totals, medians and searches."""
