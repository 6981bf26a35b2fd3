"""Streaming jobs that consume polls of the live status feeds."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import MINUTE
from tailwater.operators.network import Rivers
from tailwater.operators.sequences import window_clause
from tailwater.operators.status import (
    deduplicate_status,
    build_poll_filter,
    get_latest_poll_times,
)
from tailwater.plans.incremental import IncrementalSpanTable
from tailwater.plans.ingest import StatusStore
from tailwater.plans.refresh import ImpactMap
from tailwater.schemas import MONITOR_KEY, SNAPSHOT_KEY, STATES, TABLE_SCHEMAS
from tailwater.session import get_parallelism
from tailwater.sinks.geojson import read_points
from tailwater.sinks.keyed_table import KeyedTable
from tailwater.sinks.publication import Publication, Run
from tailwater.sources.status_feeds import parse_lines
from tailwater.sources.tables import join_provider, create_local_df
from tailwater.streaming.base import StreamJob


class ImpactRefreshJob(StreamJob):
    """Refreshes the published reaches and points as polls arrive.

    A snapshot may span several batches, so the job stores each provider's latest snapshot. It
    republishes the providers whose latest snapshot a batch replaced or extended. The global
    timestamp advances when a single batch updates all ``expected`` providers. If ``site`` is set,
    the job also updates the files there, as the scheduled refresh does. Every batch adds a run to
    the publication, so runs are compressed; the site's files are not.
    """

    inputs = ("monitor_status",)
    rereads_batches = True

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rivers: Rivers,
        expected: Collection[str] = (),
        site: str | None = None,
    ):
        super().__init__(spark, root)
        self.rivers, self.expected = rivers, set(expected)
        self.publication = Publication(spark, f"{root}/published", compressed=True)
        self.map = ImpactMap(self.publication, site=site)
        self.newest = KeyedTable(
            spark, f"{root}/newest", TABLE_SCHEMAS["monitor_status"], MONITOR_KEY
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        published = self._polls_on_show()
        changed = {
            provider: poll_ts
            for provider, poll_ts in get_latest_poll_times(batch_df).items()
            if poll_ts >= published.get(provider, poll_ts)
        }
        if not changed:
            return
        latest = (
            self.newest.read()
            .unionByName(batch_df)
            .where(build_poll_filter(published | changed))
        )
        self.newest.replace(deduplicate_status(latest), batch_id)
        run = Run.at(datetime.now(timezone.utc), f"batch-{batch_id}")
        self.publication.release(
            self.map.stage(self.newest.read(), changed, self.rivers, run)
        )
        if self.expected and self.expected <= set(changed):
            self.publication.mark_complete(run)
        self.map.update_site()

    def read(self) -> DataFrame:
        """Return the published impact points with their snapshot timestamps."""
        polls = self._polls_on_show().items()
        published = create_local_df(
            self.spark, polls, "provider string, snapshot_ts timestamp"
        )
        return join_provider(read_points(self.publication), published)

    def _polls_on_show(self) -> dict[str, datetime]:
        return {
            upload.provider: upload.snapshot_ts for upload in self.publication.visible()
        }


class FeedIngestJob(StreamJob):
    """Validates incoming feed lines, and counts monitor states and rejected lines per poll."""

    inputs = ("status_lines",)

    def __init__(self, spark: SparkSession, root: str, providers: DataFrame):
        super().__init__(spark, root)
        self.providers = providers
        self.store = StatusStore(spark, root)
        count_fields = ", ".join(
            f"n_{name} bigint" for name in ("lines", "rejected", *STATES)
        )
        schema = f"provider string, snapshot_ts timestamp, {count_fields}"
        self.polls = KeyedTable(
            spark, f"{root}/polls", schema, SNAPSHOT_KEY, dated_by="snapshot_ts"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        # Repartition first: parsing dominates, and a small file read by one task holds many lines.
        return parse_lines(
            lines.repartition(get_parallelism(self.spark), "line_id"), self.providers
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.load(batch_df, batch_id)
        # Line counts are additive, but a superseding row can change a monitor's state, so state
        # counts are recomputed.
        previous_counts = self.polls.around(batch_df).selectExpr(
            *SNAPSHOT_KEY, "n_lines", "n_rejected", "string(NULL) AS state"
        )
        increments = batch_df.selectExpr(
            *SNAPSHOT_KEY, "1", "int(reason IS NOT NULL)", "NULL"
        )
        states = self.store.status.around(batch_df).selectExpr(
            *SNAPSHOT_KEY, "0", "0", "state"
        )
        counts = (
            previous_counts.union(increments)
            .union(states)
            .groupBy(*SNAPSHOT_KEY)
            .agg(
                *aliased_exprs(n_lines="sum(n_lines)", n_rejected="sum(n_rejected)"),
                *aliased_exprs(
                    **{f"n_{state}": f"count_if(state = '{state}')" for state in STATES}
                ),
            )
        )
        self.polls.upsert(counts, batch_id)

    def read(self) -> DataFrame:
        state_count_cols = [f"n_{state}" for state in STATES]
        return self.polls.read().selectExpr(
            *SNAPSHOT_KEY,
            "n_lines",
            "n_rejected",
            f"n_lines - n_rejected - {' - '.join(state_count_cols)} AS n_superseded",
            *state_count_cols,
        )


class FeedGapsJob(StreamJob):
    """Detects gaps where a monitor is missing from the feed. A late poll removes or splits a gap.

    Stores the spans in which each monitor was present: one row per week if it has no gaps.
    """

    inputs = ("monitor_status",)
    rereads_batches = True
    MAX_SILENCE = 40 * MINUTE

    @cached_property
    def presence(self) -> IncrementalSpanTable:
        return IncrementalSpanTable(
            self.spark, f"{self.root}/presence", self.MAX_SILENCE
        )

    def transform(self, status: DataFrame) -> DataFrame:
        return status.where("monitor_id IS NOT NULL").selectExpr(
            *MONITOR_KEY, "snapshot_ts AS ts"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.presence.apply(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the feed gaps. Open gaps are measured up to the latest poll of any provider."""
        spans = self.presence.read()
        latest_poll_micros = spans.selectExpr("coalesce(max(stop), 0)").first()[0]
        gap_expr = f"(coalesce(back, {latest_poll_micros}) - stop)"
        return (
            spans.selectExpr(
                "*", f"lead(start) {window_clause(MONITOR_KEY, ['start'])} AS back"
            )
            .where(f"{gap_expr} > {self.MAX_SILENCE}")
            .selectExpr(
                *MONITOR_KEY,
                "timestamp_micros(stop) AS last_seen",
                "timestamp_micros(back) AS back_at",
                f"{gap_expr} / {MINUTE} AS gap_min",
            )
        )
