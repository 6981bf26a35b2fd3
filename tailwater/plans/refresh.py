"""The 15-minute refresh job, which publishes reaches and impact points from monitor status."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.projection import with_lon_lat
from tailwater.functions.times import EPOCH
from tailwater.operators.impact import downstream_info
from tailwater.operators.network import Rasters, RiverNetwork, Rivers
from tailwater.operators.reaches import impacted_reaches
from tailwater.operators.status import (
    get_latest_poll_times,
    get_recent_discharges,
    get_snapshot_revisions,
    get_snapshots_at,
    with_scenarios,
)
from tailwater.plans.ingest import StatusStore
from tailwater.schemas import SCENARIOS
from tailwater.session import run_concurrently
from tailwater.sinks import documents, geojson
from tailwater.sinks.geojson import POINTS, REACHES, product_names
from tailwater.sinks.publication import GLOBAL_TIMESTAMP_FILE, Publication, Run, Upload
from tailwater.sources.tables import create_local_df, collect_provider_names, read_table
from tailwater.storage import Folder, escape_path_name

log = logging.getLogger(__name__)

SITE_FOLDER = "downstream_impact"
SITE_CONTENTS = "_uploads.txt"
TIMESTAMP = "timestamp.txt"
DOCUMENT_FORMATS = {
    REACHES: (geojson.read_reaches, documents.write_multilines),
    POINTS: (geojson.read_points, documents.write_point_collections),
}


@dataclass(frozen=True)
class RunReport:
    """The providers that a run published, skipped as already published, or had no snapshot for."""

    published: list[str]
    already_done: list[str]
    missing: list[str]


@dataclass(frozen=True)
class ImpactMap:
    """The impact products of one publication. All providers and scenarios are traced together.

    If ``site`` is set, the currently published products are also mirrored to stable paths::

        <site>/downstream_impact/<provider>/<provider>_{now,info_now}_<scenario>.geojson
        <site>/downstream_impact/<provider>/<provider>_timestamp.txt
        <site>/downstream_impact/global_timestamp.txt
    """

    publication: Publication
    kinds: Sequence[str] = (REACHES, POINTS)
    scenarios: Sequence[str] = SCENARIOS
    site: str | None = None

    @property
    def products(self) -> list[str]:
        return [
            name for kind in self.kinds for name in product_names(kind, self.scenarios)
        ]

    def refresh(
        self,
        status: DataFrame,
        rivers: Rivers,
        run: Run,
        expected: Collection[str] = (),
    ) -> RunReport:
        """Publish each provider's latest snapshot at or before the run time.

        A provider is skipped if this run already published that snapshot and no rows were added
        since, so a restart does only the remaining work and reruns are idempotent. An ``expected``
        provider with no snapshot does not block the others, but stops the global timestamp from
        advancing.
        """
        poll_times = get_latest_poll_times(status, run.run_ts)
        revisions = get_snapshot_revisions(status, poll_times)
        published = self.publication.finished(run, self.products)
        pending = {
            provider: snapshot_ts
            for provider, snapshot_ts in poll_times.items()
            if published.get(provider) != (snapshot_ts, revisions[provider])
        }
        staged = self.stage(status, pending, rivers, run)
        self.publication.release(
            [replace(upload, revision=revisions[upload.provider]) for upload in staged]
        )
        missing = sorted(set(expected) - set(poll_times))
        if missing:
            log.warning(
                "run %s has no snapshot from: %s", run.run_id, ", ".join(missing)
            )
        else:
            self.publication.mark_complete(run)
        self.update_site()
        return RunReport(sorted(pending), sorted(poll_times.keys() - pending), missing)

    def stage(
        self,
        status: DataFrame,
        poll_times: Mapping[str, datetime],
        rivers: Rivers,
        run: Run,
    ) -> list[Upload]:
        """Write the products of the given snapshots, without releasing them."""
        if not poll_times:
            return []
        placed_sources, network = rivers.trace(
            get_recent_discharges(get_snapshots_at(status, poll_times))
        )
        return self.stage_traced(placed_sources, network, poll_times, run)

    def stage_traced(
        self,
        placed_sources: DataFrame,
        network: RiverNetwork,
        poll_times: Mapping[str, datetime],
        run: Run,
    ) -> list[Upload]:
        """Stage products like ``stage``, from sources that have already been traced."""
        placed_sources = with_scenarios(placed_sources, self.scenarios)

        def stage_kind(kind: str) -> list[Upload]:
            if kind == REACHES:
                features = geojson.build_reach_features(
                    impacted_reaches(placed_sources, network, ["scenario"])
                )
            else:
                points = downstream_info(placed_sources, network, ["scenario"])
                features = geojson.build_point_features(with_lon_lat(points))
            return self.publication.stage(
                features, run, product_names(kind, self.scenarios), poll_times
            )

        staged = run_concurrently(
            self.publication.spark, (partial(stage_kind, kind) for kind in self.kinds)
        )
        return [upload for uploads in staged for upload in uploads]

    def layers(self) -> DataFrame:
        """Return one row per published provider and scenario, with its timestamp file contents."""
        snapshot_times = {
            upload.provider: upload.snapshot_ts
            for upload in self.publication.visible(self.products)
        }
        update_times = {
            provider: self.publication.updated_at(provider)
            for provider in snapshot_times
        }
        global_updated_at = self.publication.completed_at()
        return create_local_df(
            self.publication.spark,
            [
                (
                    provider,
                    scenario,
                    snapshot_ts,
                    update_times[provider],
                    global_updated_at,
                )
                for provider, snapshot_ts in snapshot_times.items()
                for scenario in self.scenarios
            ],
            "provider string, scenario string, snapshot_ts timestamp, updated_at string, "
            "global_updated_at string",
        )

    def update_site(self) -> None:
        """Sync the site, writing documents, then provider timestamps, then the global timestamp.

        The site keeps a manifest of synced uploads, so only changed providers are rewritten and
        the next run completes an interrupted sync.
        """
        if self.site is None:
            return
        site = Folder(self.publication.spark, f"{self.site}/{SITE_FOLDER}")
        synced_paths = set((site.read_text(SITE_CONTENTS) or "").splitlines())
        visible_uploads = self.publication.visible(self.products)
        if stale_providers := sorted(
            {
                upload.provider
                for upload in visible_uploads
                if upload.path not in synced_paths
            }
        ):
            self.export_documents(site.root, stale_providers, documents.BY_PROVIDER)
            for provider in stale_providers:
                timestamp_path = documents.BY_PROVIDER.format(
                    provider=escape_path_name(provider), ending=TIMESTAMP
                )
                site.write_text(timestamp_path, self.publication.updated_at(provider))
            site.write_text(
                SITE_CONTENTS, "\n".join(upload.path for upload in visible_uploads)
            )
        completed_at = self.publication.completed_at()
        if completed_at and completed_at != site.read_text(GLOBAL_TIMESTAMP_FILE):
            site.write_text(GLOBAL_TIMESTAMP_FILE, completed_at)

    def export_documents(
        self, root: str, providers: Sequence[str], layout: str = documents.SIDE_BY_SIDE
    ) -> None:
        """Export the published features as one FeatureCollection file per provider and product."""

        def export_kind(kind: str) -> None:
            read, write = DOCUMENT_FORMATS[kind]
            write(
                read(self.publication, self.scenarios),
                root,
                providers,
                self.scenarios,
                layout,
            )

        run_concurrently(
            self.publication.spark, (partial(export_kind, kind) for kind in self.kinds)
        )


def read_rasters(spark: SparkSession, tables: str) -> Rasters:
    return Rasters(
        read_table(spark, tables, "flow_cells"), read_table(spark, tables, "grid_meta")
    )


def load_rivers(spark: SparkSession, tables: str, network: str | None = None) -> Rivers:
    """Load the stored network from the ``network`` folder if given, otherwise read the rasters."""
    if network is None:
        return read_rasters(spark, tables)
    return RiverNetwork.load(network, read_table(spark, tables, "grid_meta"))


def refresh(
    spark: SparkSession,
    tables: str,
    output: str,
    run: Run,
    network: str | None = None,
    site: str | None = None,
) -> RunReport:
    """Publish both products and scenarios under ``output``, for all providers in ``tables``."""
    return ImpactMap(Publication(spark, output), site=site).refresh(
        read_table(spark, tables, "monitor_status"),
        load_rivers(spark, tables, network),
        run,
        expected=collect_provider_names(read_table(spark, tables, "providers")),
    )


def refresh_from_landing(
    spark: SparkSession,
    landing: str,
    tables: str,
    output: str,
    run: Run | None = None,
    network: str | None = None,
    site: str | None = None,
    kinds: Sequence[str] = (REACHES, POINTS),
) -> RunReport:
    """Load the raw feeds in ``landing`` into ``<output>/feeds``, then publish like ``refresh``.

    Only polls that changed since the last run are parsed. If ``run`` is omitted, the run time
    defaults to the timestamp of the latest landed poll.
    """
    providers = read_table(spark, tables, "providers")
    store = StatusStore(spark, f"{output}/feeds")
    store.catch_up(landing, providers)
    status = store.status.read()
    run = run or Run.at(max(get_latest_poll_times(status).values(), default=EPOCH))
    return ImpactMap(Publication(spark, output), kinds, site=site).refresh(
        status,
        load_rivers(spark, tables, network),
        run,
        collect_provider_names(providers),
    )
