"""Input datasets shared across queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.times import utc
from tailwater.operators import periods, status
from tailwater.operators.network import Rasters, RiverNetwork, Rivers
from tailwater.plans.refresh import load_rivers, read_rasters
from tailwater.sources.geojson import read_features
from tailwater.sources.tables import read_table

# Default as-of timestamp for queries.
AS_OF = utc("2024-01-31 00:00")
# Minimum flow accumulation, in cells, for a cell to count as a river channel.
MIN_CHANNEL_CELLS = 50


@dataclass(frozen=True)
class Inputs:
    """Input tables in one directory, queried at ``as_of``, with an optional stored ``network``."""

    spark: SparkSession
    tables: str
    as_of: datetime = AS_OF
    network: str | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables, name)

    def status(self) -> DataFrame:
        return self.table("monitor_status")

    def alerts(self) -> DataFrame:
        return self.table("monitor_alerts")

    def features(self) -> DataFrame:
        return read_features(self.table("geo_collections"))

    def rasters(self) -> Rasters:
        return read_rasters(self.spark, self.tables)

    def rivers(self) -> Rivers:
        return load_rivers(self.spark, self.tables, self.network)

    def rivers_for_runs(self, *run_times: datetime | str) -> RiverNetwork:
        """Return the network downstream of the sources in the latest snapshots at each run time."""
        status_df = self.status()
        poll_filters = (
            status.build_poll_filter(status.get_latest_poll_times(status_df, run_time))
            for run_time in set(run_times)
        )
        return self.on_rivers(
            status.get_recent_discharges(status_df.where(" OR ".join(poll_filters)))
        )[1]

    @cached_property
    def polls(self) -> dict[str, datetime]:
        return status.get_latest_poll_times(self.status(), self.as_of)

    def snapshot(self) -> DataFrame:
        return status.get_snapshots_at(self.status(), self.polls)

    def current_sources(self) -> DataFrame:
        return status.get_current_discharges(self.snapshot())

    def recent_sources(self) -> DataFrame:
        return status.get_recent_discharges(self.snapshot())

    def positions(self) -> DataFrame:
        return status.get_latest_positions(self.status())

    def periods(self, *states: str) -> DataFrame:
        intervals = periods.state_intervals(self.alerts(), self.as_of)
        return periods.build_histories(intervals, self.as_of, *states)

    def spans(self, *states: str) -> DataFrame:
        return periods.to_spans(self.periods(*states))

    def on_rivers(self, points: DataFrame) -> tuple[DataFrame, RiverNetwork]:
        """Return the points on land, snapped to grid cells, and their downstream network."""
        return self.rivers().trace(points)

    def scenarios_on_rivers(self) -> tuple[DataFrame, RiverNetwork]:
        """Return the snapped sources for both scenarios and their downstream network."""
        snapped_sources, network = self.on_rivers(self.recent_sources())
        return status.with_scenarios(snapped_sources), network
