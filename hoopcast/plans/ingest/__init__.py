"""CSV ingestion and merging of results and corrections into stored tables."""
