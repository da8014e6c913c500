"""Incrementally updated team tables: season profile, recent form, Elo and standings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import in_seasons, distinct_seasons
from hoopcast.operators.elo import EloSettings, rate_games
from hoopcast.operators.form import (
    FORM_LENGTH,
    RECENT_SOURCES,
    form_aggregates,
    get_last_games,
)
from hoopcast.operators.games import (
    unpivot_game_sides,
    compute_game_efficiency,
    victory_margin,
)
from hoopcast.operators.summaries import summarise_seasons
from hoopcast.schemas import (
    TEAM_SHUFFLE_KEY,
    GAME_SCHEMA,
    SEASON_KEY,
    TEAM_SEASON_KEY,
    to_ddl,
)
from hoopcast.scratch import cached, materialize
from hoopcast.session import run_concurrently
from hoopcast.sources.parquet import KeyedTable
from hoopcast.sources.results_store import ResultsStore
from hoopcast.streaming.job import FeedJob

TEAM_KEY_SCHEMA = "league string, season int, team_id bigint"


class LiveSeasonProfile(FeedJob):
    """Aggregates team records and efficiency from a box score feed. State holds sums and counts."""

    output_mode = "update"
    MEASURES = {
        "games": "bigint",
        "wins": "bigint",
        "win_pct": "double",
        "avg_margin": "double",
        "avg_poss": "double",
        "off_rtg": "double",
        "def_rtg": "double",
        "net_rtg": "double",
        "efg": "double",
        "last_day": "int",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.profiles = self.keyed_table(
            "profiles", f"{TEAM_KEY_SCHEMA}, {to_ddl(self.MEASURES)}", TEAM_SEASON_KEY
        )

    def plan(self, box_scores: DataFrame) -> DataFrame:
        return summarise_seasons(compute_game_efficiency(box_scores), *self.MEASURES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.profiles.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.profiles.read()


class LiveRecentForm(FeedJob):
    """Summarises each team's latest games from a box score feed, by game date, not arrival order.

    Each team's row stores those games, which are re-ranked together with each batch's new games.
    """

    KEPT = {
        "game_seq": "bigint",
        "day_num": "int",
        "win": "int",
        "score_diff": "int",
        "off_rtg": "double",
        "def_rtg": "double",
        "net_rtg": "double",
    }

    def __init__(self, spark: SparkSession, folder: str, length: int = FORM_LENGTH):
        super().__init__(spark, folder)
        self.length = length
        schema = (
            f"{TEAM_KEY_SCHEMA}, games_used bigint, from_day int, to_day int,"
            f" {to_ddl(dict.fromkeys(RECENT_SOURCES, 'double'))}, kept array<struct<{to_ddl(self.KEPT)}>>"
        )
        self.form = self.keyed_table("form", schema, TEAM_SEASON_KEY)

    def plan(self, box_scores: DataFrame) -> DataFrame:
        return compute_game_efficiency(box_scores).select(*TEAM_SEASON_KEY, *self.KEPT)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(get_last_games(batch, self.length).drop("recency")) as new_games:
            stored_form = _read_stored_teams(self.form, batch_id, new_games)
            candidate_games = stored_form.select(
                *TEAM_SEASON_KEY, F.inline("kept")
            ).unionByName(new_games)
            form = (
                get_last_games(candidate_games, self.length)
                .groupBy(*TEAM_SHUFFLE_KEY)
                .agg(
                    *form_aggregates(),
                    F.collect_list(F.struct(*self.KEPT)).alias("kept"),
                )
            )
            self.form.upsert(form, batch_id)

    def result(self) -> DataFrame:
        return self.form.read().drop("kept")


class LiveElo(FeedJob):
    """Maintains Elo ratings from a results feed.

    A late-arriving game invalidates all later ratings that depend on its two teams, so the job logs
    games and a start-of-day rating snapshot for each day a team plays. Each batch replays a season
    from the earliest day with a new game and upserts only the ratings that changed.
    """

    TEAM_DAY = [*TEAM_SHUFFLE_KEY, "day_num"]

    def __init__(
        self, spark: SparkSession, folder: str, settings: EloSettings = EloSettings()
    ):
        super().__init__(spark, folder)
        self.settings = settings
        game_schema = f"game_seq bigint, {to_ddl(GAME_SCHEMA)}"
        snapshot_schema = f"{TEAM_KEY_SCHEMA}, day_num int, elo double"
        self.games = self.keyed_table("games", game_schema, ["game_seq", *SEASON_KEY])
        self.mornings = self.keyed_table("mornings", snapshot_schema, self.TEAM_DAY)
        self.ratings = self.keyed_table(
            "ratings", f"{TEAM_KEY_SCHEMA}, games bigint, elo double", TEAM_SEASON_KEY
        )

    def plan(self, results: DataFrame) -> DataFrame:
        return results.filter(victory_margin().isNotNull())

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.games.upsert(batch, batch_id)
        new_games = self.games.log.read_versions([batch_id])
        replay_filter = _from_earliest_day_filter(new_games)
        games = materialize(self.games.read(only=replay_filter))
        snapshots, ratings = run_concurrently(
            self.spark,
            lambda: materialize(self.mornings.read(batch_id, replay_filter)),
            lambda: materialize(
                _read_stored_teams(self.ratings, batch_id, unpivot_game_sides(games))
            ),
        )
        # Start each team from its first snapshot in the replay range, or else its current rating.
        first_snapshots = snapshots.groupBy(*TEAM_SHUFFLE_KEY).agg(
            F.min_by("elo", "day_num").alias("morning")
        )
        initial_ratings = ratings.join(first_snapshots, TEAM_SHUFFLE_KEY, "left")
        initial_ratings = initial_ratings.withColumn(
            "start_elo", F.coalesce("morning", "elo")
        )
        daily_ratings = materialize(
            _get_daily_team_ratings(rate_games(games, self.settings, initial_ratings))
        )

        partial_counts = ratings.drop("elo").unionByName(
            summarise_seasons(unpivot_game_sides(new_games), "games")
        )
        game_counts = partial_counts.groupBy(*TEAM_SHUFFLE_KEY).agg(
            F.sum("games").alias("games")
        )
        latest_ratings = daily_ratings.groupBy(*TEAM_SHUFFLE_KEY).agg(
            F.max_by("evening", "day_num").alias("elo")
        )
        changed_snapshots = daily_ratings.join(snapshots, snapshots.columns, "anti")
        changed_ratings = latest_ratings.join(game_counts, TEAM_SHUFFLE_KEY).join(
            ratings, ratings.columns, "anti"
        )
        run_concurrently(
            self.spark,
            lambda: self.mornings.upsert(changed_snapshots, batch_id),
            lambda: self.ratings.upsert(changed_ratings, batch_id),
        )

    def result(self) -> DataFrame:
        return self.ratings.read()


class CorrectedStandings(FeedJob):
    """Updates standings incrementally from a feed of corrections.

    Each batch subtracts the contributions of the replaced games and adds those of their new
    versions, so only the affected teams are upserted.
    """

    TOTALS = ("wins", "losses", "points_for", "points_against")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.results = ResultsStore(spark, f"{folder}/results")
        self.keyed_tables.append(self.results.table)
        schema = f"{TEAM_KEY_SCHEMA}, {to_ddl(dict.fromkeys(self.TOTALS, 'bigint'))}"
        self.standings = self.keyed_table(
            "standings", schema, TEAM_SEASON_KEY, is_live="wins + losses > 0"
        )

    def start_with(self, results: DataFrame) -> None:
        """Load the initial results that corrections apply to, unless a previous run already did."""
        self.results.start_with(results)
        if not self.standings.next_version():
            self.standings.upsert(
                self._summed(self._contributions(results, sign=1)), version=0
            )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        changes = self.results.apply(batch, version)
        additions = self._contributions(changes.filter("not is_void"), sign=1)
        retractions = self._contributions(
            changes.select("old.*").filter("not is_void"), sign=-1
        )
        deltas = additions.union(retractions)
        stored_standings = _read_stored_teams(self.standings, version, deltas)
        self.standings.upsert(
            self._summed(stored_standings.unionByName(deltas)), version
        )

    def result(self) -> DataFrame:
        return self.standings.read()

    def _contributions(self, games: DataFrame, sign: int) -> DataFrame:
        amounts = (
            F.col("win"),
            1 - F.col("win"),
            F.zeroifnull("score"),
            F.zeroifnull("opp_score"),
        )
        signed_amounts = (
            (sign * x.cast("bigint")).alias(name)
            for name, x in zip(self.TOTALS, amounts)
        )
        return unpivot_game_sides(games.select(*GAME_SCHEMA)).select(
            *TEAM_SEASON_KEY, *signed_amounts
        )

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*TEAM_SHUFFLE_KEY).agg(
            *(F.sum(name).alias(name) for name in self.TOTALS)
        )


def _read_stored_teams(
    table: KeyedTable, before_version: int, teams: DataFrame
) -> DataFrame:
    """Read the previously stored rows for the team-seasons in `teams`, pruning other seasons."""
    return table.read(before_version, in_seasons(distinct_seasons(teams))).join(
        teams, TEAM_SHUFFLE_KEY, "semi"
    )


def _from_earliest_day_filter(games: DataFrame) -> Column:
    """Build a literal predicate selecting each season from its earliest day in `games` onward."""
    earliest_days = games.groupBy(*SEASON_KEY).agg(F.min("day_num")).collect()
    predicates = (
        in_seasons([season]) & (F.col("day_num") >= day)
        for *season, day in earliest_days
    )
    return reduce(or_, predicates, F.lit(False))


def _get_daily_team_ratings(rated_games: DataFrame) -> DataFrame:
    """Return start-of-day (`elo`) and end-of-day (`evening`) ratings from `rate_games` output."""
    side_structs = (
        F.struct(
            *(
                F.col(f"{side}_{name}").alias(name)
                for name in ("team_id", "before", "after")
            )
        )
        for side in "wl"
    )
    return (
        rated_games.select(
            *SEASON_KEY, "day_num", "game_seq", F.inline(F.array(*side_structs))
        )
        .groupBy(*LiveElo.TEAM_DAY)
        .agg(
            F.min_by("before", "game_seq").alias("elo"),
            F.max_by("after", "game_seq").alias("evening"),
        )
    )
