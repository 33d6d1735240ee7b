"""Data lake entry point: the landing zone, history table and model layers under one root directory."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tremorlake.history import loads
from tremorlake.history.store import History
from tremorlake.layers import checks
from tremorlake.layers.build import (
    BuildResult,
    build_models,
    get_layer_tables,
    published_mart,
)
from tremorlake.layers.models import MART
from tremorlake.layers.refresh import Increment, SchemaPolicy
from tremorlake.sources.folder import FolderFeedSource
from tremorlake.sources.landing import LandingZone
from tremorlake.sources.service import Service
from tremorlake.storage.table import Table
from tremorlake.streaming.feed_files import FeedLoader


class DailyRunResult(NamedTuple):
    """Result of a scheduled run: the load status of each pending file, and the model build result."""

    verdicts: DataFrame
    build: BuildResult


class Lake:
    """A data lake whose environments share the landing zone and history but have their own layers."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        environment: str = "dev",
        inherited_history: DataFrame | None = None,
    ):
        self.spark = spark
        self.environment = environment
        self._models = f"{root}/models"
        self.zone = LandingZone(spark, f"{root}/landing")
        self.history = History(spark, f"{root}/history", inherited_history)
        self._feed_loader = f"{root}/feed_loader"
        self.quarantine = Table(spark, f"{self._feed_loader}/quarantine")
        self.layers = get_layer_tables(spark, f"{self._models}/{environment}")
        self.published_mart = published_mart(spark, self._models, environment)

    def feed_loader(self, source: FolderFeedSource) -> FeedLoader:
        """Return a streaming loader that ingests files from `source` and writes invalid lines to `quarantine`."""
        return FeedLoader(self.history, source, self._feed_loader)

    def build(
        self,
        full_refresh: bool = False,
        test_run: bool = False,
        policy: SchemaPolicy = SchemaPolicy.FAIL,
        increment: Increment = Increment.UPDATE_TIME,
    ) -> BuildResult:
        """Refresh this environment's layers from the history table."""
        history_df = self.history.read()
        return build_models(
            history_df,
            self._models,
            self.environment,
            full_refresh,
            test_run,
            policy,
            increment,
        )

    def run_day(
        self,
        service: Service,
        now: datetime,
        increment: Increment = Increment.UPDATE_TIME,
    ) -> DailyRunResult:
        """Run the idempotent daily job: a catch-up load from the service, then a refresh of the layers."""
        file_status_df = loads.catch_up(
            self.history, self.zone, service, now.date(), now
        )
        return DailyRunResult(
            file_status_df, self.build(test_run=False, increment=increment)
        )

    def mart(self) -> DataFrame:
        """Read the published mart, including its `event_month` partition column."""
        table = self.layers[MART.name]
        return table.scan(table.published())

    def register_views(self) -> None:
        """Register snapshots of `history` and the published `staging`, `warehouse` and `mart` as temp views."""
        self.history.read().createOrReplaceTempView("history")
        for name, table in self.layers.items():
            if (published := table.published()).number:
                table.scan(published).createOrReplaceTempView(name)

    def watermarks(self) -> DataFrame:
        """Return the watermarks of the history table and each stored layer."""
        return checks.watermarks(self.history.read(), self.layers)

    def gather(self, min_folders: int = 16) -> int:
        """Compact fragmented partitions and return their count. Must not run concurrently with other jobs."""
        tables = (
            self.zone.listing,
            self.history.table,
            self.quarantine,
            *self.layers.values(),
        )
        return sum(len(table.gather(min_folders)) for table in tables)

    def unused_folders(self) -> list[str]:
        """List the directories superseded by later writes or orphaned by killed runs."""
        stores = (
            self.zone,
            self.history,
            self.quarantine,
            *self.layers.values(),
            self.published_mart,
        )
        return [folder for store in stores for folder in store.unused_folders()]
