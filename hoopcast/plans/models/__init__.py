"""Fitting, validating and comparing models."""
