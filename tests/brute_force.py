"""Brute-force reference implementations for results that have no SQL definition."""

import csv
import math
import re
from collections import defaultdict

import numpy as np

FILE_FIELDS = {
    "Season": ("season", 32),
    "DayNum": ("day_num", 32),
    "WTeamID": ("w_team_id", 64),
    "WScore": ("w_score", 32),
    "LTeamID": ("l_team_id", 64),
    "LScore": ("l_score", 32),
    "WLoc": ("w_loc", None),
    "NumOT": ("num_ot", 32),
}
VENUE_SIGNS = {"H": 1, "A": -1}


def group_by_season(games: list[dict]) -> dict[tuple, list[dict]]:
    seasons = defaultdict(list)
    for game in sorted(games, key=lambda g: (g["season"], g["day_num"], g["game_seq"])):
        seasons[game["league"], game["season"]].append(game)
    return seasons


def filter_scored_games(games: list[dict]) -> list[dict]:
    return [game for game in games if None not in (game["w_score"], game["l_score"])]


def drop_self_matches(games: list[dict]) -> list[dict]:
    return [game for game in games if game["w_team_id"] != game["l_team_id"]]


def elo(
    games: list[dict], k=20, start=1500, home=70, carryover=0.0
) -> dict[tuple, tuple]:
    """Return the initial and final Elo rating of each team-season."""
    latest_ratings = defaultdict(lambda: start)
    result = {}
    for (league, season), season_games in group_by_season(
        filter_scored_games(games)
    ).items():
        teams = {
            game[side] for game in season_games for side in ("w_team_id", "l_team_id")
        }
        initial_ratings = {
            team: start + carryover * (latest_ratings[league, team] - start)
            for team in teams
        }
        ratings = dict(initial_ratings)
        for game in season_games:
            winner = game["w_team_id"]
            loser = game["l_team_id"]
            rating_diff = ratings[winner] - ratings[loser]
            loser_win_prob = 1 / (
                1
                + 10 ** ((rating_diff + home * VENUE_SIGNS.get(game["w_loc"], 0)) / 400)
            )
            margin = abs(game["w_score"] - game["l_score"])
            delta = k * loser_win_prob * math.log1p(margin) / (1 + rating_diff / 2200)
            ratings[winner], ratings[loser] = (
                ratings[winner] + delta,
                ratings[loser] - delta,
            )
        for team in teams:
            latest_ratings[league, team] = ratings[team]
            result[league, season, team] = (initial_ratings[team], ratings[team])
    return result


def compute_margin_ratings(games: list[dict]) -> dict[tuple, float]:
    """Compute margin ratings by solving each season's ridge regression as a dense system."""
    ratings = {}
    for season, season_games in group_by_season(
        drop_self_matches(filter_scored_games(games))
    ).items():
        teams = sorted(
            {game[side] for game in season_games for side in ("w_team_id", "l_team_id")}
        )
        design = np.array(
            [
                [(t == g["w_team_id"]) - (t == g["l_team_id"]) for t in teams]
                for g in season_games
            ]
        )
        margins = [
            g["w_score"] - g["l_score"] - 3 * VENUE_SIGNS.get(g["w_loc"], 0)
            for g in season_games
        ]
        coefficients = np.linalg.solve(
            design.T @ design + np.eye(len(teams)), design.T @ margins
        )
        ratings |= {
            (*season, team): 100 + value for team, value in zip(teams, coefficients)
        }
    return ratings


def parse_file(file_name: str, text: str | None) -> tuple[list[dict], list[int]]:
    """Parse a result file and return its accepted games and rejected line numbers."""
    header, *lines = re.split(
        r"\r?\n", (text or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    accepted, rejected = [], []
    for line_no, line in enumerate(lines, start=2):
        if not line:
            continue
        try:
            values = _parse_line(_split_csv_line(header), _split_csv_line(line))
        except (ValueError, csv.Error):
            rejected.append(line_no)
        else:
            accepted.append(
                {
                    "file_name": file_name,
                    "line_no": line_no,
                    "league": file_name[0],
                    **values,
                }
            )
    return accepted, rejected


def _split_csv_line(line: str) -> list[str]:
    return next(csv.reader([line], strict=True))


def _parse_line(header: list[str], fields: list[str]) -> dict:
    if len(fields) != len(header):
        raise ValueError("field count")
    values = {}
    for csv_column, (name, bits) in FILE_FIELDS.items():
        values[name] = field = (
            fields[header.index(csv_column)] if csv_column in header else ""
        ) or None
        if field and bits:
            values[name] = int(field)
            in_range = -(2 ** (bits - 1)) <= values[name] < 2 ** (bits - 1)
            if not in_range or not re.fullmatch(r" *-?[0-9]+ *", field):
                raise ValueError("bad number")
    if None in (
        values[name] for name in ("season", "day_num", "w_team_id", "l_team_id")
    ):
        raise ValueError("missing key")
    return values
