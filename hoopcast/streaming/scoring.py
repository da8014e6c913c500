"""Streaming model inference for matchup requests."""

from pyspark.sql import DataFrame, SparkSession

from hoopcast.models.forecasting import LeagueModels
from hoopcast.operators.requests import malformed_requests, valid_requests
from hoopcast.scratch import cached
from hoopcast.streaming.job import FeedJob


class RequestScoring(FeedJob):
    """Scores requests with saved models. The feature table is reloaded for every batch."""

    def __init__(
        self, spark: SparkSession, folder: str, model_folder: str, features_path: str
    ):
        super().__init__(spark, folder)
        self.models = LeagueModels.load(spark, model_folder)
        self.features_path = features_path
        self.forecasts = self.append_table(
            "forecasts", "matchup_id string, league string, pred double"
        )
        self.malformed = self.append_table("malformed", "matchup_id string")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        features = self.spark.read.parquet(self.features_path)
        with cached(batch) as requests:
            self.malformed.write(malformed_requests(requests), batch_id)
            self.forecasts.write(
                self.models.forecast(valid_requests(requests), features), batch_id
            )

    def result(self) -> DataFrame:
        return self.forecasts.read()
