"""Team-season feature engineering from box scores."""
