"""Elo ratings with home advantage and margin weighting.

Each game depends on the ratings produced by earlier games, which a SQL window cannot express. A
season whose measured size fits one task is streamed through it in order (`fold`). Larger seasons
are split into blocks that are rated in parallel until they converge (`blocks`).
"""

from hoopcast.operators.elo.ratings import (
    EloSettings,
    carried_ratings,
    final_ratings,
    rate_games,
    rate_games_under,
)

__all__ = [
    "EloSettings",
    "carried_ratings",
    "final_ratings",
    "rate_games",
    "rate_games_under",
]
