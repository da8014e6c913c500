"""Input table schemas and the grouping keys used by the jobs."""

SEASON_KEY = ("league", "season")
TEAM_SEASON_KEY = (*SEASON_KEY, "team_id")
GAME_KEY = (*SEASON_KEY, "day_num", "w_team_id", "l_team_id")

# The same keys, reordered for grouping, joining and sorting. Spark compares the first key column
# much faster than the rest, so the highest-cardinality column goes first.
TEAM_SHUFFLE_KEY = list(reversed(TEAM_SEASON_KEY))
GAME_SHUFFLE_KEY = list(reversed(GAME_KEY))

# Box-score counts: maps each stored w_/l_ column suffix to its name from a team's perspective.
BOX_COUNTS = {
    "fgm": "fgm",
    "fga": "fga",
    "fgm3": "fgm3",
    "fga3": "fga3",
    "ftm": "ftm",
    "fta": "fta",
    "or": "oreb",
    "dr": "dreb",
    "ast": "ast",
    "to": "tov",
    "stl": "stl",
    "blk": "blk",
    "pf": "pf",
}
BOX_COLUMNS = tuple(f"{side}_{stat}" for side in "wl" for stat in BOX_COUNTS)

GAME_SCHEMA = {
    "league": "string",
    "season": "int",
    "day_num": "int",
    "w_team_id": "bigint",
    "w_score": "int",
    "l_team_id": "bigint",
    "l_score": "int",
    "w_loc": "string",
    "num_ot": "int",
}

TABLE_SCHEMAS = {
    "compact_results": {
        "game_seq": "bigint",
        **GAME_SCHEMA,
        "reported_at": "timestamp_ntz",
    },
    "detailed_results": {
        "game_seq": "bigint",
        **GAME_SCHEMA,
        **dict.fromkeys(BOX_COLUMNS, "int"),
        "reported_at": "timestamp_ntz",
    },
    "tourney_results": {
        "game_seq": "bigint",
        **GAME_SCHEMA,
        "reported_at": "timestamp_ntz",
    },
    "system_rankings": {
        "season": "int",
        "ranking_day_num": "int",
        "system_name": "string",
        "team_id": "bigint",
        "ordinal_rank": "int",
    },
    "matchup_requests": {"matchup_id": "string", "placeholder": "double"},
    "teams": {"team_id": "bigint", "league": "string", "team_name": "string"},
    "result_corrections": {
        "correction_id": "bigint",
        "game_seq": "bigint",
        "is_void": "boolean",
        **GAME_SCHEMA,
        "reported_at": "timestamp_ntz",
    },
    "result_files": {"file_name": "string", "csv_text": "string"},
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
