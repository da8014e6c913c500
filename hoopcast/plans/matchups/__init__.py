"""Team matchups for tournament games and prediction requests."""
