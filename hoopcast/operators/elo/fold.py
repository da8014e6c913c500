"""Sequential Elo updates, run within a task on bounded batches of games."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoopcast.functions.probability import ELO_SCALE

# Favourites win by more, so their gain is scaled by DAMPING / (DAMPING + LEAD_DAMPING * lead).
DAMPING = 2.2
LEAD_DAMPING = 0.001

# Maximum number of games converted to Python scalars at a time.
MAX_GAMES_PER_SLICE = 50_000
TEAMS_PER_BATCH = 10_000

GAME_COLUMNS = ("game_seq", "day_num", "w_team_id", "l_team_id", "margin", "home_edge")
OUTCOME_COLUMNS = ("w_before", "l_before", "shift")


class GroupRatingResult(NamedTuple):
    """A group's games in chronological order, their outcomes and its teams' final ratings."""

    games: pa.Table
    outcomes: np.ndarray
    team_ids: np.ndarray
    ratings: np.ndarray

    def rated_games(self, keys: list[str]) -> pa.Table:
        """Return the games with their pre-game ratings and rating change."""
        table = self.games.select([*keys, *GAME_COLUMNS])
        for name, values in zip(OUTCOME_COLUMNS, self.outcomes.T):
            table = table.append_column(name, pa.array(values))
        return table

    def labelled(self, keys: list[str], **columns: np.ndarray) -> pa.Table:
        """Build a table from `columns`, prepending this group's `keys` to every row."""
        values = pa.table(columns)
        key_rows = self.games.select(keys).take(
            np.zeros(values.num_rows, dtype=np.int64)
        )
        return pa.table(key_rows.columns + values.columns, names=[*keys, *columns])


def rate_group(
    games: pa.Table,
    start: float,
    initial_ratings: pa.Table | None = None,
    guest_ratings: pa.Table | None = None,
) -> GroupRatingResult:
    """Rate one group's games, ordered by day and then `game_seq`.

    Teams begin at `start` unless overridden by `initial_ratings` (ref = team id, rating). If
    `guest_ratings` (ref = game_seq, rating) is given, the team identified by `guest_side` is rated
    in another block: it uses the supplied rating for that game only, defaulting to `start`.
    """
    games = games.sort_by([("day_num", "ascending"), ("game_seq", "ascending")])
    sides = np.column_stack(
        [games["w_team_id"].to_numpy(), games["l_team_id"].to_numpy()]
    )
    is_guest = np.zeros(sides.shape, dtype=bool)
    if guest_ratings is not None:
        is_guest = games["guest_side"].to_numpy()[:, None] == np.array([1, 2])

    team_ids, team_indices = np.unique(sides[~is_guest], return_inverse=True)
    guest_game_seqs = games["game_seq"].to_numpy()[is_guest.any(axis=1)]
    rating_indices = np.empty(sides.shape, dtype=np.int64)
    rating_indices[~is_guest] = team_indices
    rating_indices[is_guest] = len(team_ids) + np.arange(len(guest_game_seqs))
    ratings = _lookup_ratings(team_ids, initial_ratings, start) + _lookup_ratings(
        guest_game_seqs, guest_ratings, start
    )

    columns = (
        *rating_indices.T,
        games["home_edge"].to_numpy(),
        games["stake"].to_numpy(),
    )
    outcomes = np.empty((games.num_rows, len(OUTCOME_COLUMNS)))
    for offset in range(0, games.num_rows, MAX_GAMES_PER_SLICE):
        chunk = slice(offset, offset + MAX_GAMES_PER_SLICE)
        outcomes[chunk].flat = _apply_elo_updates(
            ratings, zip(*(column[chunk].tolist() for column in columns))
        )
    return GroupRatingResult(
        games, outcomes, team_ids, np.array(ratings[: len(team_ids)])
    )


def stream_games(
    keys: list[str], start: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield games with their `OUTCOME_COLUMNS`, keeping only one rating per team as state.

    Rows must be sorted by `keys` and then chronologically. A row with a non-null `opening` is not
    a game: it sets the initial rating of `w_team_id`, overriding `start`.
    """
    for _, group_batches in _iter_groups(keys, batches):
        ratings = defaultdict(lambda: start)
        for batch in group_batches:
            games, outcomes = _rate_batch(ratings, batch)
            outcomes = np.reshape(outcomes, (-1, len(OUTCOME_COLUMNS)))
            columns = [*games.select([*keys, *GAME_COLUMNS]).columns, *outcomes.T]
            yield pa.record_batch(columns, [*keys, *GAME_COLUMNS, *OUTCOME_COLUMNS])


def stream_ratings(
    keys: list[str], start: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each team's final `elo` per group. Takes the same input as `stream_games`."""
    for key_row, group_batches in _iter_groups(keys, batches):
        ratings = defaultdict(lambda: start)
        for batch in group_batches:
            _rate_batch(ratings, batch)
        final_ratings = iter(ratings.items())
        while teams := list(islice(final_ratings, TEAMS_PER_BATCH)):
            key_rows = key_row.take(np.zeros(len(teams), dtype=np.int64))
            columns = [*key_rows.columns, *map(pa.array, zip(*teams))]
            yield pa.record_batch(columns, [*keys, "team_id", "elo"])


def _iter_groups(
    keys: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows with equal `keys` into (key row, batch iterator) pairs."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [
                batch[key].dictionary_encode("encode").indices.to_numpy()
                for key in keys
            ]
            offsets = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
            yield from (
                batch[offset:end]
                for offset, end in pairwise([*offsets, batch.num_rows])
            )

    return groupby(split_batches(), lambda group_batch: group_batch.select(keys)[:1])


def _rate_batch(
    ratings: dict[int, float], batch: pa.RecordBatch
) -> tuple[pa.RecordBatch, list[float]]:
    """Update `ratings` in place from a group's next batch and return its games and outcomes."""
    if batch["opening"].null_count < batch.num_rows:
        initial_ratings = batch.filter(batch["opening"].is_valid())
        ratings.update(
            zip(
                initial_ratings["w_team_id"].to_pylist(),
                initial_ratings["opening"].to_pylist(),
            )
        )
        batch = batch.filter(batch["opening"].is_null())
    columns = (batch[name] for name in ("w_team_id", "l_team_id", "home_edge", "stake"))
    return batch, _apply_elo_updates(
        ratings, zip(*(x.to_numpy(zero_copy_only=False).tolist() for x in columns))
    )


def _lookup_ratings(
    refs: np.ndarray, lookup: pa.Table | None, default: float
) -> list[float]:
    if lookup is None:
        return [default] * len(refs)
    ratings = dict(
        zip(lookup["ref"].to_numpy().tolist(), lookup["rating"].to_numpy().tolist())
    )
    return [ratings.get(ref, default) for ref in refs.tolist()]


def _apply_elo_updates(
    ratings: list[float] | dict[int, float], games: Iterable[tuple]
) -> list[float]:
    """Update `ratings` in place and return each game's `OUTCOME_COLUMNS` values in a flat list."""
    outcomes = []
    try:
        for winner, loser, home_edge, stake in games:
            w_before, l_before = ratings[winner], ratings[loser]
            lead = w_before - l_before
            odds = 10.0 ** ((lead + home_edge) / ELO_SCALE)
            shift = stake / (1.0 + odds) * DAMPING / (DAMPING + LEAD_DAMPING * lead)
            ratings[winner] = w_before + shift
            ratings[loser] = l_before - shift
            outcomes += (w_before, l_before, shift)
    except (ZeroDivisionError, OverflowError) as error:
        raise ValueError(
            "Elo ratings ran out of range; choose a smaller step size k"
        ) from error
    return outcomes
