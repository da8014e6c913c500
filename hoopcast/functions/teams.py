"""Column expressions for decoding team ids and venue codes.

A team id is circuit * 10000 plus a four-digit number, which is below 3000 in the men's league.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopcast.functions.numbers import floor_div

MEN, WOMEN = "M", "W"
IDS_PER_CIRCUIT = 10_000
FIRST_WOMENS_NUMBER = 3000

# Placeholder ids shared by all non-member opponents in the men's and women's leagues.
CATCH_ALL_IDS = (1000, 3000)

VENUES = {"home": "H", "away": "A", "neutral": "N"}


def circuit_of(team_id: Column) -> Column:
    """Return the team's circuit: teams that mostly play each other and hold their own tournament."""
    return floor_div(team_id, IDS_PER_CIRCUIT)


def league_of(team_id: Column) -> Column:
    """Return the team's league, or null if the id is null."""
    is_men = F.pmod(team_id, F.lit(IDS_PER_CIRCUIT)) < FIRST_WOMENS_NUMBER
    return F.when(is_men, MEN).when(~is_men, WOMEN)


def is_catch_all(team_id: Column) -> Column:
    """Check whether the id is a placeholder for non-member opponents rather than a single team."""
    return team_id.isin(*CATCH_ALL_IDS)


def venue_sign(venue: Column) -> Column:
    """Encode the venue as 1 for home, -1 for away, and 0 for neutral or unknown."""
    return F.when(venue == "H", 1).when(venue == "A", -1).otherwise(0)


def opposite_venue(venue: Column) -> Column:
    """Return the venue code from the opponent's perspective, or null for an unknown code."""
    return F.when(venue == "H", "A").when(venue == "A", "H").when(venue == "N", "N")
