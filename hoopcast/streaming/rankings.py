"""Streaming job that updates each team's consensus rank as systems publish new rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.operators.rankings import (
    RANKED_TEAM_KEY,
    SYSTEM_RANK_KEY,
    consensus_aggregates,
    drop_null_ranks,
    latest_rank,
)
from hoopcast.schemas import TABLE_SCHEMAS, to_ddl
from hoopcast.streaming.job import FeedJob


class LiveRankingConsensus(FeedJob):
    """Tracks each system's latest ranks and recomputes the consensus for teams in each batch."""

    output_mode = "update"
    SCHEMA = (
        "season int, team_id bigint, systems bigint, mean_rank double, median_rank double,"
        " newest_day int"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ranks = self.keyed_table(
            "ranks", to_ddl(TABLE_SCHEMAS["system_rankings"]), SYSTEM_RANK_KEY
        )
        self.consensus = self.keyed_table("consensus", self.SCHEMA, RANKED_TEAM_KEY)

    def plan(self, rankings: DataFrame) -> DataFrame:
        by_system = drop_null_ranks(rankings).groupBy(*SYSTEM_RANK_KEY)
        return by_system.agg(
            latest_rank(), F.max("ranking_day_num").alias("ranking_day_num")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.ranks.upsert(batch, batch_id)
        updated_ranks = self.ranks.log.read_versions([batch_id])
        seasons = [
            row.season for row in updated_ranks.select("season").distinct().collect()
        ]
        consensus = (
            self.ranks.read(only=F.col("season").isin(seasons))
            .join(updated_ranks, list(RANKED_TEAM_KEY), "semi")
            .groupBy(*RANKED_TEAM_KEY)
            .agg(
                *consensus_aggregates("systems"),
                F.max("ranking_day_num").alias("newest_day")
            )
        )
        self.consensus.upsert(consensus, batch_id)

    def result(self) -> DataFrame:
        return self.consensus.read()
