"""Write-audit-publish model build: each layer is published only if no check has failed so far."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorlake.history.reports import VERSION_ORDER
from tremorlake.layers.checks import CheckResult, declared_checks, run_checks
from tremorlake.layers.models import LAYERS, MART, Layer
from tremorlake.layers.refresh import (
    Increment,
    SchemaPolicy,
    layer_table,
    refresh_by_load_time,
    refresh_by_update_time,
)
from tremorlake.storage.publication import PUBLISHING_RUN, PublishedTable
from tremorlake.storage.scratch import materialize
from tremorlake.storage.table import Table

log = logging.getLogger(__name__)

TEST_RUN_ROWS = 100


@dataclass
class BuildResult:
    """The tables of a model build, keyed by layer name, and its data quality check results."""

    tables: dict[str, Table]
    checks: list[CheckResult] = field(default_factory=list)

    @property
    def failed(self) -> bool:
        return any(check.status == "fail" for check in self.checks)

    def rows(self, layer: Layer) -> DataFrame:
        """Read the latest version of a layer, whether or not it was published."""
        return self.tables[layer.name].read_head()


def get_layer_tables(
    spark: SparkSession, folder: str, layers: Sequence[Layer] = LAYERS
) -> dict[str, Table]:
    """Return the tables at `<folder>/<layer>`, keyed by layer name."""
    return {
        layer.name: layer_table(spark, f"{folder}/{layer.name}", layer)
        for layer in layers
    }


def published_mart(
    spark: SparkSession, root: str, environment: str = "dev"
) -> PublishedTable:
    """`<root>/<environment>/published/mart`: the last mart that passed, as plain Parquet by `event_month`."""
    folder = f"{root}/{environment}"
    return PublishedTable(
        layer_table(spark, f"{folder}/{MART.name}", MART),
        f"{folder}/published",
        MART.name,
    )


def build_models(
    source_df: DataFrame,
    root: str,
    environment: str = "dev",
    full_refresh: bool = False,
    test_run: bool = False,
    policy: SchemaPolicy = SchemaPolicy.FAIL,
    increment: Increment = Increment.UPDATE_TIME,
    stop_on_failure: bool = False,
    layers: Sequence[Layer] = LAYERS,
    run: int | str | None = None,
) -> BuildResult:
    """Refresh the tables at `<root>/<environment>/<layer>` from the history in `source_df`.

    A layer that fails a check is logged and left unpublished, so readers still see the last good version.
    Unless `stop_on_failure` is set, downstream layers are still built and checked as drafts, so the impact
    can be inspected. If all checks pass, the mart is exported to `published_mart`, tagged with `run`.
    A failing run still completes an earlier publish that was interrupted.

    A `test_run` processes only the first `TEST_RUN_ROWS` rows and writes to separate tables, so that
    it cannot advance the watermarks of the real ones.
    """
    folder = f"{root}/{environment}/test_run" if test_run else f"{root}/{environment}"
    result = BuildResult(get_layer_tables(source_df.sparkSession, folder, layers))

    upstream_df = _first_rows(source_df) if test_run else source_df
    for layer in layers:
        table = result.tables[layer.name]
        if result.failed and stop_on_failure:
            result.checks += declared_checks(layer)
        else:
            refresh_options = {
                "full": full_refresh or test_run,
                "policy": policy,
                "clustered": layer is not layers[0],
            }
            if increment is Increment.LOAD_TIME:
                refresh_by_load_time(
                    table, layer.model(upstream_df), source_df, **refresh_options
                )
            else:
                refresh_by_update_time(layer, table, upstream_df, **refresh_options)
            upstream_df = table.read_head()
            result.checks += run_checks(layer, upstream_df)
        if not result.failed:
            table.publish({PUBLISHING_RUN: run})

    for check in result.checks:
        level = logging.INFO if check.status == "pass" else logging.WARNING
        log.log(level, "%s, %s test of %s: %s (failures: %s)", *check)
    if MART.name in result.tables and not test_run:
        published_mart(source_df.sparkSession, root, environment).update()
    return result


def _first_rows(history_df: DataFrame) -> DataFrame:
    """Return a deterministic sample for test runs. Finding its max id first avoids sorting all the wide rows."""
    max_id = (
        history_df.select("id")
        .orderBy("id")
        .limit(TEST_RUN_ROWS)
        .agg(F.max("id"))
        .first()[0]
    )
    candidates_df = history_df.filter(
        F.col("id").isNull() | (F.col("id") <= F.lit(max_id))
    )
    return materialize(candidates_df.orderBy("id", *VERSION_ORDER).limit(TEST_RUN_ROWS))
