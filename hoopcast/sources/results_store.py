"""The stored results table, into which archives and corrections are merged."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import in_seasons, distinct_seasons
from hoopcast.operators.corrections import PRECEDENCE_COLUMNS, get_latest_corrections
from hoopcast.schemas import (
    GAME_SHUFFLE_KEY,
    GAME_SCHEMA,
    GAME_KEY,
    SEASON_KEY,
    TABLE_SCHEMAS,
    to_ddl,
)
from hoopcast.scratch import materialize
from hoopcast.sources.parquet import AppendTable, KeyedTable
from hoopcast.sources.result_files import LINE_KEY
from hoopcast.sources.tables import conform_to_schema

# `origin` records a game's original source: "feed", "archive" or "correction".
STORE_SCHEMA = TABLE_SCHEMAS["compact_results"] | {
    "origin": "string",
    "file_name": "string",
    "line_no": "int",
    "correction_id": "bigint",
    "is_void": "boolean",
}

# Archived games have no feed sequence number. Theirs count up from this value, far below any
# `game_seq` that the feed has used or that a correction may assign to a missing game.
FIRST_ARCHIVE_SEQ = -(2**62)
# Maximum number of changed games pushed down as an IN list; larger sets use a range predicate.
MAX_IN_LIST_GAMES = 1000


class ResultsStore:
    """Results keyed by `game_seq` and partitioned by league and season.

    Each merge atomically appends one version containing only the changed rows, without rewriting
    existing data. Voided games are soft-deleted so that a change older than the void cannot restore
    them. Merges into the same store must run serially. Call `table.compact()` every few dozen
    merges to keep reads fast.
    """

    def __init__(self, spark: SparkSession, path: str):
        log = AppendTable(spark, path, to_ddl(STORE_SCHEMA), SEASON_KEY)
        self.table = KeyedTable(
            log, ["game_seq", *SEASON_KEY], is_live="origin is not null"
        )

    def start_with(self, results: DataFrame) -> None:
        """Initialise the store with `results`. Does nothing if it is already initialised."""
        if not self.table.next_version():
            self.table.upsert(
                _conform_to_store_schema(results, origin="feed"), version=0
            )

    def games(self) -> DataFrame:
        """Return the current games, excluding voided ones."""
        return self.table.read().filter("not is_void").drop("is_void")

    def add_archive(self, games: DataFrame) -> None:
        """Insert the games from `get_accepted_games` that are not already stored.

        Games are deduplicated, keeping the first occurrence. New games get sequence numbers after
        those of earlier archives, ordered by file name and line number.
        """
        value_columns = [name for name in GAME_SCHEMA if name not in GAME_KEY]
        first_record = F.min(F.struct(*LINE_KEY, *value_columns)).alias("first")
        deduped = (
            games.groupBy(*GAME_SHUFFLE_KEY)
            .agg(first_record)
            .select(*GAME_KEY, "first.*")
        )
        existing_keys = (
            self.table.read(only=in_seasons(distinct_seasons(games)))
            .select(*GAME_KEY)
            .distinct()
        )
        new_games = materialize(
            materialize(deduped)
            .join(existing_keys, GAME_SHUFFLE_KEY, "anti")
            .orderBy(*LINE_KEY)
        )
        if new_games.isEmpty():
            return
        archived = self.table.read(only=F.col("game_seq") < 0).filter(
            "origin = 'archive'"
        )
        next_seq = archived.agg(F.max("game_seq") + 1).first()[0] or FIRST_ARCHIVE_SEQ
        inserts = new_games.withColumn(
            "game_seq", F.monotonically_increasing_id() + next_seq
        )
        self.table.upsert(
            _conform_to_store_schema(inserts, origin="archive"),
            self.table.next_version(),
        )

    def apply(self, corrections: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert corrections as `version`, which defaults to the next version.

        Returns the applied changes, each with the row it replaced in the `old` struct column.
        """
        version = self.table.next_version() if version is None else version
        changes = materialize(get_latest_corrections(corrections))
        existing = self.table.read(version, _build_pushdown_filter(changes)).join(
            changes, "game_seq", "semi"
        )
        old_rows = existing.select("game_seq", F.struct(*STORE_SCHEMA).alias("old"))
        is_newer = F.struct(*PRECEDENCE_COLUMNS) > F.struct(
            *(f"old.{name}" for name in PRECEDENCE_COLUMNS)
        )
        applied = materialize(
            changes.join(old_rows, "game_seq", "left")
            .filter(F.isnull("old.correction_id") | is_newer)
            .withColumn("origin", F.coalesce("old.origin", F.lit("correction")))
            .withColumns({name: F.col(f"old.{name}") for name in LINE_KEY})
        )
        if not applied.isEmpty():
            partition_changed = "old is not null and not (old.league <=> league and old.season <=> season)"
            tombstones = applied.filter(partition_changed).select(
                "game_seq", "old.league", "old.season"
            )
            self.table.upsert(
                applied.unionByName(tombstones, allowMissingColumns=True), version
            )
        return applied


def _build_pushdown_filter(changes: DataFrame) -> Column:
    """Build a literal predicate covering every changed `game_seq`, to enable data skipping."""
    seq = F.col("game_seq")
    seq_values = [
        row.game_seq for row in changes.select(seq).take(MAX_IN_LIST_GAMES + 1)
    ]
    if len(seq_values) <= MAX_IN_LIST_GAMES:
        return seq.isin(seq_values)
    return seq.between(*changes.agg(F.min(seq), F.max(seq)).first())


def _conform_to_store_schema(games: DataFrame, origin: str) -> DataFrame:
    with_metadata = games.withColumns(
        {"origin": F.lit(origin), "is_void": F.lit(False)}
    )
    return conform_to_schema(with_metadata, STORE_SCHEMA)
