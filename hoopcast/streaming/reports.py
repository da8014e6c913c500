"""Streaming jobs that deduplicate reports, join results to box scores and monitor the feed."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.distributed.seasons import in_seasons
from hoopcast.functions.numbers import floor_div
from hoopcast.operators.calendar import game_date
from hoopcast.operators.games import total_points
from hoopcast.schemas import GAME_SHUFFLE_KEY, GAME_SCHEMA, GAME_KEY, SEASON_KEY, to_ddl
from hoopcast.scratch import materialize
from hoopcast.session import get_max_rows_per_window, get_shuffle_partitions
from hoopcast.streaming.job import FeedJob

MICROS_PER_SECOND = 1_000_000


class GameDeduplicator(FeedJob):
    """Keeps the first report of each game and drops duplicates, however late they arrive.

    `dropDuplicates` would keep an arbitrary report among duplicates in the same micro-batch.
    An aggregation keeps the earliest and combines duplicates before the shuffle.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.games = self.append_table(
            "games", f"game_seq bigint, {to_ddl(GAME_SCHEMA)}"
        )

    def plan(self, results: DataFrame) -> DataFrame:
        # In a stream this is the batch timestamp, which is checkpointed and reused on retry.
        timestamped = results.withColumn("batch_time", F.current_timestamp())
        value_columns = [name for name in GAME_SCHEMA if name not in GAME_KEY]
        return timestamped.groupBy(*GAME_SHUFFLE_KEY).agg(
            F.min(F.struct("batch_time", "game_seq", *value_columns)).alias("first"),
            F.max("batch_time").alias("last_batch_time"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_games = batch.filter(F.col("first.batch_time") == F.col("last_batch_time"))
        self.games.write(new_games.select(*GAME_KEY, "first.*"), batch_id)

    def result(self) -> DataFrame:
        return self.games.read()


class BoxScoreMatcher(FeedJob):
    """Joins each result to the box scores reported within a time window around it.

    An unmatched result is emitted immediately and retracted if a matching box score arrives later.
    Both feeds are logged, and each batch is joined with the logged reports near its time range.
    A stream-stream outer join would require a watermark and drop late data.
    Duplicates multiply the join output, so games with very many pairs are salted across tasks.
    """

    REPORT = {
        "is_box": "boolean",
        "game_seq": "bigint",
        **{name: GAME_SCHEMA[name] for name in (*GAME_KEY, "w_score", "l_score")},
        "filed_micros": "bigint",
    }
    SCHEMA = (
        "result_seq bigint, box_seq bigint, league string, season int, delay_seconds bigint,"
        " scores_agree boolean, is_withdrawn boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours_early: int = 12,
        hours_late: int = 48,
    ):
        super().__init__(spark, folder)
        self.early, self.late = (
            3600 * MICROS_PER_SECOND * hours for hours in (hours_early, hours_late)
        )
        report_key = ["game_seq", "is_box", *SEASON_KEY]
        self.reports = self.keyed_table("reports", to_ddl(self.REPORT), report_key)
        self.matches = self.keyed_table(
            "matches",
            self.SCHEMA,
            ["result_seq", "box_seq", *SEASON_KEY],
            is_live="not is_withdrawn",
        )

    def plan(self, results: DataFrame, box_scores: DataFrame) -> DataFrame:
        since_epoch = F.col("reported_at") - F.lit("1970-01-01").cast("timestamp_ntz")
        filed_micros = (since_epoch.cast("decimal(24, 6)") * MICROS_PER_SECOND).cast(
            "bigint"
        )
        results, box_scores = (
            feed.withColumns(
                {"is_box": F.lit(is_box), "filed_micros": filed_micros}
            ).select(*self.REPORT)
            for feed, is_box in ((results, False), (box_scores, True))
        )
        return results.union(box_scores).filter("filed_micros is not null")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.reports.upsert(batch, batch_id)
        incoming = self.reports.log.read_versions([batch_id]).drop("version")
        filed_micros = F.col("filed_micros")
        tolerance = max(self.early, self.late)
        time_ranges = (
            incoming.groupBy(*SEASON_KEY)
            .agg(F.min(filed_micros) - tolerance, F.max(filed_micros) + tolerance)
            .collect()
        )
        range_filters = (
            in_seasons([row[:2]]) & filed_micros.between(*row[2:])
            for row in time_ranges
        )
        existing = self.reports.read(batch_id, reduce(or_, range_filters, F.lit(False)))
        existing = materialize(
            existing.join(
                incoming.select(*GAME_SHUFFLE_KEY).distinct(), GAME_SHUFFLE_KEY, "semi"
            )
        )
        skewed_games = self._crowded_games(incoming.unionByName(existing))
        incoming, existing = (
            df.join(skewed_games, GAME_SHUFFLE_KEY, "left").fillna({"salts": 1})
            for df in (incoming, existing)
        )
        new_matches = self._pair(incoming, incoming.unionByName(existing), "left")
        late_matches = materialize(self._pair(existing, incoming, "inner"))
        retractions = late_matches.select("result_seq", *SEASON_KEY).distinct()
        retractions = retractions.withColumn("is_withdrawn", F.lit(True))
        changes = new_matches.union(late_matches).unionByName(
            retractions, allowMissingColumns=True
        )
        self.matches.upsert(changes, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().drop("is_withdrawn")

    def _crowded_games(self, reports: DataFrame) -> DataFrame:
        """Return skewed games with too many pairs for one task, and their salt count in `salts`."""
        pair_count = F.count_if("is_box") * F.count_if(~F.col("is_box"))
        num_partitions = F.lit(get_shuffle_partitions(self.spark))
        num_salts = F.least(
            F.ceil(pair_count / get_max_rows_per_window(self.spark)), num_partitions
        )
        return materialize(
            reports.groupBy(*GAME_SHUFFLE_KEY)
            .agg(num_salts.alias("salts"))
            .filter("salts > 1")
        )

    def _pair(self, results: DataFrame, box_scores: DataFrame, how: str) -> DataFrame:
        """Join the result rows of `results` to the box score rows of `box_scores`."""
        delay = F.col("box.filed_micros") - F.col("result.filed_micros")
        key_conditions = [
            F.col(f"result.{key}") == F.col(f"box.{key}")
            for key in (*GAME_SHUFFLE_KEY, "salt")
        ]
        scores_agree = F.expr(
            "result.w_score <=> box.w_score and result.l_score <=> box.l_score"
        )
        salted_results = results.filter("not is_box").withColumn(
            "salt", F.pmod(F.hash("game_seq"), "salts")
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        replicated_box_scores = box_scores.filter("is_box").withColumn(
            "salt", all_salts
        )
        # Set the partition count explicitly, or AQE would coalesce based on the small input size.
        salted_results = salted_results.repartition(
            get_shuffle_partitions(self.spark), *GAME_SHUFFLE_KEY, "salt"
        )
        in_window = delay.between(-self.early, self.late)
        joined = salted_results.alias("result").join(
            replicated_box_scores.alias("box"), [*key_conditions, in_window], how
        )
        return joined.select(
            F.col("result.game_seq").alias("result_seq"),
            F.col("box.game_seq").alias("box_seq"),
            "result.league",
            "result.season",
            floor_div(delay, MICROS_PER_SECOND).alias("delay_seconds"),
            F.when(F.isnotnull("box.game_seq"), scores_agree).alias("scores_agree"),
            F.lit(False).alias("is_withdrawn"),
        )


class FeedMonitor(FeedJob):
    """Tracks results feed volume, scoring and lateness over a 7-day window that slides daily."""

    output_mode = "update"
    SCHEMA = "league string, start_date date, reports bigint, avg_points double, late_reports bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.weeks = self.keyed_table("weeks", self.SCHEMA, ["league", "start_date"])

    def plan(self, results: DataFrame) -> DataFrame:
        played_date = game_date(F.col("season"), F.col("day_num"))
        days_late = F.datediff(F.col("reported_at").cast("date"), played_date)
        return (
            results.groupBy("league", F.window("reported_at", "7 days", "1 day"))
            .agg(
                F.count("*").alias("reports"),
                F.avg(total_points()).alias("avg_points"),
                F.count_if(days_late > 1).alias("late_reports"),
            )
            .withColumn("start_date", F.col("window.start").cast("date"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.weeks.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read()
