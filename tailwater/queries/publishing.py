"""Publishing queries. Each runs a job and reads its published output back as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.payloads import parse_json_value
from tailwater.functions.projection import with_lon_lat
from tailwater.functions.times import instant, utc
from tailwater.operators import audit, status
from tailwater.operators.impact import downstream_info
from tailwater.operators.reaches import impacted_reaches
from tailwater.plans import history, refresh
from tailwater.plans.refresh import SITE_FOLDER, ImpactMap
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.schemas import (
    CURRENT_SCENARIO,
    MONITOR_KEY,
    RECENT_SCENARIO,
    SNAPSHOT_KEY,
)
from tailwater.session import materialize, new_workspace_path
from tailwater.sinks import documents
from tailwater.sinks.archive import MapArchive, ReachArchive, stamp_time
from tailwater.sinks.geojson import POINTS, REACHES, read_points, read_reaches
from tailwater.sinks.histories import HISTORY_PRODUCTS, read_histories
from tailwater.sinks.publication import Publication, Run
from tailwater.sources.status_feeds import land_lines
from tailwater.sources.tables import create_local_df, collect_provider_names
from tailwater.storage import Folder

LAYER = ["provider", "scenario"]
JOINED_LABELS = "array_join(labels, '|') AS labels"
HISTORY_NAME = "IF(state = 'discharging', 'discharge', 'offline') AS history"
HISTORY_PROVIDER = "avenmere"
PAGES_AS_OF = utc("2024-01-31 01:30")
# An initial run, a newer run, a rerun of it, and a late run with an older timestamp.
SUCCESSIVE_RUNS = (
    "2024-01-30 17:00",
    "2024-01-31 00:00",
    "2024-01-31 00:00",
    "2024-01-30 12:00",
)
SITE_RUNS = ("2024-01-30 12:00", "2024-01-31 00:00")
FRAME_EVERY = timedelta(minutes=15)
# Aggregates over ``coordinates``: line count, vertex count and bounding box.
LINE_FIGURES = {"n_lines": "count(*)", "n_vertices": "sum(size(coordinates))"} | {
    f"{bound}_{axis}": f"{bound}(array_{bound}(transform(coordinates, p -> p[{index}])))"
    for bound in ("min", "max")
    for index, axis in enumerate(("lon", "lat"))
}


def refresh_all_providers(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Run the 15-minute refresh and return counts and update times per provider and scenario."""
    output = output or new_workspace_path(spark, "impact")
    refresh.refresh(spark, tables, output, Run.at(as_of), network)
    impact_map = ImpactMap(Publication(spark, output))
    reaches = read_reaches(impact_map.publication).groupBy(*LAYER)
    stats = reaches.agg(
        *aliased_exprs(n_reaches="count(*)", n_vertices="sum(size(coordinates))")
    )
    count_cols = ["n_points", "max_upstream", "n_reaches", "n_vertices"]
    layers = (
        _summarize_published_points(impact_map).join(stats, LAYER, "left").fillna(0)
    )
    return layers.select(*LAYER, *count_cols, "updated_at", "global_updated_at")


def publish_impact_points(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Publish the count, density and labels of the discharges upstream of each impacted cell."""
    points = read_points(
        _publish_impact(Inputs(spark, tables, as_of, network), POINTS, output)
    )
    return points.selectExpr(
        *LAYER,
        "node_id",
        "lon",
        "lat",
        "n_upstream",
        "upstream_m2",
        "per_km2",
        JOINED_LABELS,
    )


def publish_impacted_reaches(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Publish the reaches downstream of discharges as lines and return one row per vertex."""
    reaches = read_reaches(
        _publish_impact(Inputs(spark, tables, as_of, network), REACHES, output)
    )
    return reaches.selectExpr(
        *LAYER,
        "reach_id",
        "posexplode(arrays_zip(node_ids, coordinates)) AS (pos, vertex)",
    ).selectExpr(
        "* EXCEPT (vertex)",
        "vertex.node_ids AS node_id",
        "vertex.coordinates[0] AS lon",
        "vertex.coordinates[1] AS lat",
    )


def publish_discharge_history(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish the table of discharges, with start time, stop time and duration."""
    return _publish_and_read_history(
        Inputs(spark, tables, as_of), "discharging", output
    )


def publish_offline_history(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Publish the table of periods in which a monitor was offline."""
    return _publish_and_read_history(Inputs(spark, tables, as_of), "offline", output)


def refresh_history_from_pages(
    spark: SparkSession,
    tables: str,
    as_of: datetime = PAGES_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Publish both histories in one run from the stored alert log and newly fetched raw pages."""
    inputs = Inputs(spark, tables)
    output = output or new_workspace_path(spark, "history")
    pages = inputs.table("alert_pages")
    run = Run.at(as_of)
    publication = history.publish_histories_from_pages(
        pages, inputs.alerts(), output, run
    )
    return read_histories(publication).selectExpr(
        *MONITOR_KEY,
        HISTORY_NAME,
        "seq AS period_no",
        *("start_ts", "stop_ts", "duration_min", "ongoing", "from_pages"),
    )


def refresh_legacy_provider(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    provider: str = HISTORY_PROVIDER,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Run one provider's history job and return totals and timestamps for its five products."""
    output = output or new_workspace_path(spark, "provider")
    site = history.refresh_provider(
        spark, provider, tables, output, Run.at(as_of), network
    )
    is_provider = F.col("provider") == provider
    periods = read_histories(site.discharges_to_date)
    is_current_run = is_provider & F.expr(f"snapshot_ts = {instant(as_of)}")
    product_dfs = [
        periods.where(is_provider).selectExpr("product", "duration_min AS amount"),
        read_reaches(site.now)
        .where(is_provider)
        .selectExpr("'now'", "size(coordinates)"),
        site.past.read_entry(provider, as_of).selectExpr("'past'", "size(coordinates)"),
        read_points(site.info_now)
        .where(is_provider)
        .selectExpr("'info_now'", "n_upstream"),
    ]
    grouped = reduce(DataFrame.union, product_dfs).groupBy("product")
    publications = {"now": site.now, "info_now": site.info_now}
    publications |= dict.fromkeys(HISTORY_PRODUCTS.values(), site.discharges_to_date)
    timestamps = [
        (product, publication.updated_at(provider))
        for product, publication in publications.items()
    ]
    return (
        create_local_df(spark, timestamps, "product string, stamp string")
        .union(site.past.entries().where(is_current_run).selectExpr("'past'", "stamp"))
        .join(
            grouped.agg(*aliased_exprs(n_items="count(*)", total="sum(amount)")),
            "product",
            "left",
        )
        .fillna(0)
        .select("product", "n_items", "total", "stamp")
    )


def refresh_from_landed_feeds(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Write the stored feed lines to a landing directory and publish impact points from it."""
    inputs = Inputs(spark, tables, network=network)
    landing_dir = new_workspace_path(spark, "landing")
    output = output or new_workspace_path(spark, "impact")
    land_lines(inputs.table("status_lines"), inputs.table("providers"), landing_dir)
    refresh.refresh_from_landing(
        spark, landing_dir, tables, output, network=network, kinds=[POINTS]
    )
    impact_map = ImpactMap(Publication(spark, output), [POINTS])
    points = read_points(impact_map.publication).join(
        F.broadcast(impact_map.layers()), LAYER
    )
    return points.selectExpr(
        *LAYER, "node_id", "snapshot_ts", "n_upstream", "per_km2", JOINED_LABELS
    )


def refresh_resume_after_stop(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    earlier_run: str = "2024-01-30 12:00",
    stop_at_provider: str = "e",
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Simulate an interrupted run and summarize the published output before and after restart."""
    inputs = Inputs(spark, tables, network=network)
    polls = inputs.status()
    rivers = inputs.rivers_for_runs(earlier_run, as_of)
    publication = Publication(spark, output or new_workspace_path(spark, "impact"))
    impact_map = ImpactMap(publication, [POINTS], [RECENT_SCENARIO])
    run = Run.at(as_of)

    impact_map.refresh(polls, rivers, Run.at(earlier_run))
    staged = impact_map.stage(
        polls, status.get_latest_poll_times(polls, as_of), rivers, run
    )
    publication.release(
        [upload for upload in staged if upload.provider < stop_at_provider]
    )
    stopped = _summarize_published_points(impact_map).selectExpr(
        "'stopped' AS phase", "*"
    )
    impact_map.refresh(polls, rivers, run)
    resumed = _summarize_published_points(impact_map).selectExpr(
        "'resumed' AS phase", "*"
    )
    return stopped.union(resumed).selectExpr(
        "phase",
        *SNAPSHOT_KEY,
        "n_points",
        "max_upstream",
        "timestamp(concat(global_updated_at, 'Z')) AS global_ts",
    )


def replace_latest_impact(
    spark: SparkSession,
    tables: str,
    run_times: Sequence[str] = SUCCESSIVE_RUNS,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Summarize each provider's output after each run. Only a newer snapshot replaces it."""
    inputs = Inputs(spark, tables, network=network)
    polls = inputs.status()
    rivers = inputs.rivers_for_runs(*run_times)
    publication = Publication(spark, output or new_workspace_path(spark, "impact"))
    impact_map = ImpactMap(publication, [POINTS], [CURRENT_SCENARIO])
    summaries = []
    for run_no, run_time in enumerate(run_times, start=1):
        impact_map.refresh(polls, rivers, Run.at(run_time, run_id=str(run_no)))
        summaries.append(
            _summarize_published_points(impact_map).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return reduce(DataFrame.union, summaries).select(
        "run_no", *SNAPSHOT_KEY, "n_points", "max_upstream"
    )


def archive_reaches(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Archive every snapshot, resubmit the latest ones, and summarize the archive entries."""
    inputs = Inputs(spark, tables, network=network)
    polls = inputs.status()
    archive = ReachArchive(spark, output or new_workspace_path(spark, "archive"))
    history.archive_snapshots(polls, inputs.rivers(), archive)
    latest_polls = polls.where(
        status.build_poll_filter(status.get_latest_poll_times(polls))
    )
    history.archive_snapshots(latest_polls, inputs.rivers(), archive)
    agg_exprs = aliased_exprs(
        n_reaches="count(*)",
        n_vertices="sum(size(coordinates))",
        longest_m="max(length_m)",
    )
    stats = archive.read().groupBy(*SNAPSHOT_KEY).agg(*agg_exprs)
    return archive.entries().drop("path").join(stats, SNAPSHOT_KEY, "left").fillna(0)


def publish_map_site(
    spark: SparkSession,
    tables: str,
    run_times: Sequence[str] = SITE_RUNS,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Publish the map files at stable paths and list them after each run."""
    output = output or new_workspace_path(spark, "site")
    listings = []
    for run_no, run_time in enumerate(run_times, start=1):
        refresh.refresh(
            spark, tables, f"{output}/published", Run.at(run_time), network, output
        )
        listings.append(
            _list_site_files(spark, output).selectExpr(f"{run_no} AS run_no", "*")
        )
    return reduce(DataFrame.union, listings)


def replay_map_archive(
    spark: SparkSession,
    tables: str,
    first_frame: str = "2024-01-30 00:00",
    last_frame: str = "2024-01-31 00:30",
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Archive every snapshot by timestamp and replay the map at 15-minute intervals."""
    inputs = Inputs(spark, tables, network=network)
    archive = MapArchive(spark, output or new_workspace_path(spark, "archive"))
    history.archive_snapshots(inputs.status(), inputs.rivers(), archive)
    n_frames = (utc(last_frame) - utc(first_frame)) // FRAME_EVERY + 1
    frame_times = [utc(first_frame) + index * FRAME_EVERY for index in range(n_frames)]
    frames = [
        (
            provider,
            frame_ts,
            path,
            path and int((frame_ts - stamp_time(path)).total_seconds()),
        )
        for provider in collect_provider_names(inputs.table("providers"))
        for frame_ts, path in zip(
            frame_times, archive.paths_at(provider, frame_times), strict=True
        )
    ]
    lines = archive.read(sorted({path for _, _, path, _ in frames if path}))
    counts = {
        c: F.expr(f"nvl2(path, coalesce({c}, 0), NULL)")
        for c in ("n_lines", "n_vertices")
    }
    return (
        create_local_df(
            spark,
            frames,
            "provider string, frame_ts timestamp, path string, age_s bigint",
        )
        .join(lines.groupBy("path").agg(*aliased_exprs(**LINE_FIGURES)), "path", "left")
        .withColumns(counts)
        .select("provider", "frame_ts", "path", "age_s", *LINE_FIGURES)
    )


def export_legacy_multiline(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Write reaches in the legacy map format: one MultiLineString per provider and scenario."""
    inputs = Inputs(spark, tables, as_of, network)
    output = output or new_workspace_path(spark, "multilines")
    reaches = impacted_reaches(*inputs.scenarios_on_rivers(), ["scenario"])
    docs = documents.write_multilines(reaches, output, inputs.polls)
    stats = (
        documents.read_multilines(docs)
        .groupBy(*LAYER)
        .agg(*aliased_exprs(**LINE_FIGURES))
    )
    return (
        _list_written_files(docs)
        .join(stats, LAYER, "left")
        .fillna(0, ["n_lines", "n_vertices"])
    )


def export_point_collections(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    output: str | None = None,
    network: str | None = None,
) -> DataFrame:
    """Write impact points to one fixed-name FeatureCollection file per provider and scenario."""
    inputs = Inputs(spark, tables, as_of, network)
    output = output or new_workspace_path(spark, "collections")
    points = with_lon_lat(downstream_info(*inputs.scenarios_on_rivers(), ["scenario"]))
    docs = documents.write_point_collections(points, output, inputs.polls)
    stats = (
        documents.read_point_collections(docs)
        .groupBy(*LAYER)
        .agg(
            *aliased_exprs(
                n_points="count(*)",
                n_labels="sum(size(labels))",
                max_per_km2="max(per_km2)",
            )
        )
    )
    return (
        _list_written_files(docs)
        .join(stats, LAYER, "left")
        .fillna(0, ["n_points", "n_labels"])
    )


def export_history_columns(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF, output: str | None = None
) -> DataFrame:
    """Write both histories in the column-oriented JSON that the map's front end reads."""
    inputs = Inputs(spark, tables, as_of)
    output = output or new_workspace_path(spark, "history-columns")
    providers = collect_provider_names(inputs.alerts())
    docs = documents.write_history_columns(
        inputs.periods(*HISTORY_PRODUCTS), output, providers
    )
    return documents.read_history_columns(docs).selectExpr(
        "provider",
        HISTORY_NAME,
        "row_idx",
        "monitor_id",
        "StartTime AS start_ms",
        "StopDateTime AS stop_ms",
        "Duration AS duration_min",
    )


def product_freshness(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last update per provider and product, and the last run covering all of them."""
    inputs = Inputs(spark, tables)
    return audit.audit_freshness(
        inputs.table("run_manifest"), inputs.table("providers"), as_of
    )


def _list_written_files(docs: documents.Documents) -> DataFrame:
    return docs.listing.withColumnRenamed("path", "file_name")


def _list_site_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the site's file listing, with counts for documents and text for timestamp files."""
    folder = Folder(spark, root)
    entries = [
        (path, folder.read_text(path) if path.endswith(".txt") else None)
        for path in folder.sizes(SITE_FOLDER)
    ]
    # Each item is either a line's coordinate array or a point feature.
    n_positions = f"IF(left(text, 1) = '[', size({parse_json_value('text', documents.LINE_TYPE)}), 1)"
    stats = (
        documents.read_items(spark, root, [SITE_FOLDER] if entries else [])
        .groupBy("path")
        .agg(*aliased_exprs(n_items="count(*)", n_positions=f"sum({n_positions})"))
    )
    files = create_local_df(spark, entries, "path string, stamp string").join(
        stats, "path", "left"
    )
    counts = (
        f"IF(stamp IS NULL, coalesce({c}, 0), NULL) AS {c}" for c in stats.columns[1:]
    )
    return materialize(files.selectExpr("path", *counts, "stamp"))


def _publish_impact(inputs: Inputs, kind: str, output: str | None) -> Publication:
    publication = Publication(
        inputs.spark, output or new_workspace_path(inputs.spark, kind)
    )
    ImpactMap(publication, [kind]).refresh(
        inputs.status(), inputs.rivers(), Run.at(inputs.as_of)
    )
    return publication


def _publish_and_read_history(
    inputs: Inputs, state: str, output: str | None
) -> DataFrame:
    publication = Publication(
        inputs.spark, output or new_workspace_path(inputs.spark, "history")
    )
    history.publish_histories(
        inputs.alerts(), publication, Run.at(inputs.as_of), [state]
    )
    return read_histories(publication, [state]).select(
        *MONITOR_KEY, "seq", "start_ts", "stop_ts", "duration_min", "ongoing"
    )


def _summarize_published_points(impact_map: ImpactMap) -> DataFrame:
    """Return each published layer with its point count and maximum upstream source count."""
    points = read_points(impact_map.publication, impact_map.scenarios).groupBy(*LAYER)
    stats = points.agg(
        *aliased_exprs(n_points="count(*)", max_upstream="max(n_upstream)")
    )
    return impact_map.layers().join(stats, LAYER, "left").fillna(0)
