"""Distributed MLlib models and the studies that evaluate them."""
