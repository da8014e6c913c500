"""Small synthetic input tables with frequent data quality issues and edge cases.

One ordinary team plays a third of its league's games, one game has many duplicates, ids exceed
32 bits, and the leagues' latest seasons differ. The corrupted text is synthetic test data.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from hoopcast.schemas import BOX_COLUMNS
from tests.support import make_game, write_tables

LARGE_ID_OFFSET = 700_000 * 10_000
TEAMS = {
    league: [
        offset + base_id + n
        for offset in (0, 10_000, LARGE_ID_OFFSET)
        for n in range(1, 6)
    ]
    for league, base_id in (("M", 1100), ("W", 3100))
}
CATCH_ALL_TEAM_IDS = {"M": 1000, "W": 3000}
SEASONS = {"M": (2019, 2020, 2022, 2025), "W": (2020, 2021, 2024)}

REQUEST_IDS = (
    None,
    None,
    "",
    "2025_1101_1102",
    "2025_1101_1102",
    "2025_1102_1101",
    "2025_1101_1101",
    "2025_1000_1103",
    "2025_1000_1000",
    " 2025_1103_1104 ",
    "2025 _ 01103_1105",
    '2025_1104_1105_a "fourth", field',
    "2025_1104_1105_two\nlines",
    "2025_1104_1105_é\U0001f3c0",
    "2025_1101_1102\n",
    "2025_\t1101_1102",
    "2024_2999_3001",
    "2024_3000_3001",
    "2024_3101_1101",
    "1999_1101_1102",
    "2025_9223372036854775807_1101",
    "2025_9223372036854775808_1101",
    "2147483648_1101_1102",
    "2025_-1101_1102",
    "2025_+1101_1102",
    "2025_1101.0_1102",
    "2025_１１０１_1102",
    "2025__1102",
    "2025_1101",
    "2025-1101-1102",
)

HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"
RESULT_FILES = {
    "M_plain.csv": f"{HEADER}\n2015,1,1101,70,1102,60,H,0\n2015,1,1101,71,1102,60,A,0\n",
    "M_Again.csv": f"{HEADER}\n2015,1,1101,99,1102,60,N,0",
    "W_marked.csv": f"\N{ZERO WIDTH NO-BREAK SPACE}{HEADER}\r\n\r\n2015,2,3101,,3102,-5,H ,\r\n",
    "M_reordered.csv": (
        'LTeamID,Notes,"Season",DayNum,WTeamID,Season,WLoc\n'
        '1104,"a, ""b"", c",2015, 3 ,"1103",1999,"x,""y"""\n'
        f'1105,"{"long, " * 5000}",2015,4,1103,,""\n'
        '1105,"never closed,2015,4,1103,,H\n'
    ),
    "M_bad_lines.csv": "\n".join(
        [
            HEADER,
            HEADER,
            "2015,5,1101,70",
            "2015,5,1101,70,1102,60,H,0,extra",
            "2015,5,1101,70*,1102,60,H,0",
            "2015,5.5,1101,70,1102,60,H,0",
            "2015,5,1101,+70,1102,60,H,0",
            "2015,5,1101,  ,1102,60,H,0",
            "2015,5,1101,2147483648,1102,60,H,0",
            "2015,5,99999999999999999999,70,1102,60,H,0",
            f"2015,5,{LARGE_ID_OFFSET + 1101},0070,1102,60,H,0",
            "2015,,1101,70,1102,60,H,0",
            " ",
            ",,,,,,,",
        ]
    ),
    "M_no_day.csv": "Season,WTeamID,LTeamID\n2015,1101,1102\n",
    "M_open_header.csv": 'Season,"DayNum\n2015,1\n',
    "M_blank_first_line.csv": f"\n{HEADER}\n2015,1,1101,70,1102,60,H,0\n",
    "W odd/name: 100%+[1].csv": f"{HEADER}\n2015,9,3103,50,3104,40,N,1\n",
    "W_header_only.csv": f"{HEADER}\n",
    "W_empty.csv": "",
    "W_null.csv": None,
}

TEAM_NAMES = (
    None,
    "",
    " Padded ",
    'Say "Hi", Tech',
    "Žilina",
    "Two\nLines",
    "#1\\",
    "x" * 1200,
)


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    seasons = [(league, year) for league, years in SEASONS.items() for year in years]
    games = [
        _random_game(rng, *season, rng.randrange(133))
        for season in sorted(seasons * 90)
    ]
    games += [
        make_game(1101, 1102, season=2025, day_num=60, reported_at=datetime(2025, 1, 1))
    ] * 25
    games += [make_game(21101, 1000, season=2025), make_game(21102, 21102, season=2025)]
    compact = _simulate_reports(rng, games)
    detailed = _simulate_reports(rng, [row for row in games if row["season"] != 2019])
    detailed.append(make_game(1109, 1101, season=2025))
    tourney_games = [
        _random_game(rng, league, year, rng.randrange(134, 137))
        for league, year in seasons
        for _ in range(30)
    ]
    requests = [*REQUEST_IDS] + [
        f"{year}_{rng.choice(TEAMS[league])}_{rng.choice(TEAMS[league])}"
        for league, year in seasons * 6
    ]
    existing_game = compact[0]
    files = RESULT_FILES | {
        f"{existing_game['league']}_stored.csv": "Season,DayNum,WTeamID,LTeamID\n"
        + "{season},{day_num},{w_team_id},{l_team_id}".format(**existing_game)
    }
    write_tables(
        folder,
        compact_results=compact,
        detailed_results=detailed,
        tourney_results=_simulate_reports(rng, tourney_games),
        system_rankings=_generate_rankings(rng),
        matchup_requests=[{"matchup_id": text, "placeholder": 0.5} for text in requests]
        + [{}],
        teams=[
            {
                "team_id": team,
                "league": league,
                "team_name": TEAM_NAMES[index % len(TEAM_NAMES)],
            }
            for league, teams in TEAMS.items()
            for index, team in enumerate([CATCH_ALL_TEAM_IDS[league], *teams[:-2]])
        ],
        result_corrections=_generate_corrections(rng, compact),
        result_files=[
            {"file_name": name, "csv_text": text} for name, text in files.items()
        ],
    )


def _random_game(rng: random.Random, league: str, season: int, day: int) -> dict:
    teams = TEAMS[league]
    team_a = teams[0] if rng.random() < 0.3 else rng.choice(teams)
    circuit_teams = [team for team in teams if team // 10_000 == team_a // 10_000]
    team_b = rng.choices(
        [rng.choice(circuit_teams), rng.choice(teams), CATCH_ALL_TEAM_IDS[league]],
        [16, 1, 3],
    )[0]
    winner, loser = sorted(
        [team_a, team_b], key=lambda team: team % 7 + rng.gauss(0, 2)
    )
    row = make_game(
        winner, loser, league=league, season=season, day_num=day - day % 6 * (day < 134)
    )
    row |= {name: row[name] + rng.randrange(-2, 3) for name in BOX_COLUMNS}
    for side in "wl":
        row[f"{side}_score"] = (
            2 * row[f"{side}_fgm"] + row[f"{side}_fgm3"] + row[f"{side}_ftm"]
        )
    reported_at = datetime(season - 1, 11, 1) + timedelta(days=row["day_num"])
    venue = rng.choice("HHAN")
    overtimes = rng.choice((0, 0, 1))
    return row | {"w_loc": venue, "num_ot": overtimes, "reported_at": reported_at}


def _simulate_reports(rng: random.Random, games: list[dict]) -> list[dict]:
    """Simulate one source's game reports, with missing, duplicate, late and corrupted records."""
    delays = [timedelta(hours=hours) for hours in (0, 0, 12, 48, 500)]
    delays += [timedelta(hours=48, microseconds=1), timedelta(milliseconds=1500)]
    rows = []
    for row in games:
        for _ in range(rng.choices((0, 1, 2), (1, 16, 2))[0]):
            corruptions = [
                {"w_score": None},
                {"l_score": None},
                {"w_score": row["l_score"]},
                {"w_score": row["l_score"], "l_score": row["w_score"]},
                {"w_loc": rng.choice((None, "", "h", "H ", "X"))},
                {"num_ot": None},
                {"reported_at": None},
                {rng.choice(BOX_COLUMNS): rng.choice((None, -3, 0, 90))},
                dict.fromkeys(BOX_COLUMNS, rng.choice((None, 0))),
            ]
            reported_at = row.get("reported_at") and row["reported_at"] + rng.choice(
                delays
            )
            overrides = rng.choice(corruptions) if rng.random() < 0.3 else {}
            rows.append(row | {"reported_at": reported_at} | overrides)
    rng.shuffle(rows)
    return rows


def _generate_rankings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "season": season,
            "ranking_day_num": day,
            "system_name": system,
            "team_id": team,
            "ordinal_rank": 4 if system == "FLAT" else rng.choice((None, *range(1, 9))),
        }
        for season in (2020, 2022, 2025, 2026)
        for system in ("AAA", "aaa", "AAA ", "Ünï", "FLAT")
        for day in (0, 28, 30, 30, 96, 132, 133, 133, 140)
        for team in (*TEAMS["M"], 1777, 3101)
        if rng.random() < 0.75
    ]
    return rows + rng.sample(rows, 50)


def _generate_corrections(rng: random.Random, compact: list[dict]) -> list[dict]:
    target_seqs = [*rng.sample(range(1, len(compact) + 1), 30), *range(9001, 9008)]
    rows = []
    for correction_id in range(1, 91):
        game_seq = rng.choice(target_seqs)
        row = compact[(game_seq - 1) % len(compact)]
        changes = [
            {},
            {"w_score": 101},
            {"l_score": None},
            {"day_num": 3},
            {"season": rng.choice((2020, 2023))},
            {"w_team_id": row["l_team_id"], "l_team_id": row["w_team_id"]},
            {
                "is_void": True,
                **dict.fromkeys(("w_score", "l_score", "w_loc", "num_ot")),
            },
        ]
        reported_at = datetime(2025, 3, rng.randrange(1, 5))
        ids = {"correction_id": correction_id, "game_seq": game_seq}
        rows.append(
            row
            | ids
            | {"is_void": False, "reported_at": reported_at}
            | rng.choice(changes)
        )
    return rows + rng.sample(rows, 10)
