"""Datasets for the three exploratory charts."""
