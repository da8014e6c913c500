"""Elo ratings and the reports built on them."""
