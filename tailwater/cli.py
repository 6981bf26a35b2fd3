"""Command-line interface: ``python -m tailwater <command>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tailwater.functions.times import utc
from tailwater.plans import history, layers, refresh
from tailwater.queries.catalogue import catalogue
from tailwater.queries.inputs import Inputs
from tailwater.session import build_session
from tailwater.sinks.archive import MapArchive, ReachArchive
from tailwater.sinks.publication import Publication, Run
from tailwater.sources.geojson import select_sites
from tailwater.sources.tables import collect_provider_names
from tailwater.streaming import alerts, status
from tailwater.streaming.base import StreamJob

# Exit code for a refresh that published partial results because a provider was missing.
INCOMPLETE = 3

SELF_CONTAINED_STREAMS = {
    "discharge-history": alerts.DischargeHistoryJob,
    "monitor-state": alerts.MonitorStateJob,
    "alert-counts": alerts.AlertCountsJob,
    "recent-dischargers": alerts.RecentDischargersJob,
    "chatter-bursts": alerts.ChatterBurstsJob,
    "start-confirmation": alerts.StartConfirmationJob,
    "feed-gaps": status.FeedGapsJob,
}
STREAMS = [*SELF_CONTAINED_STREAMS, "impact", "feeds", "site-warnings"]
STREAMS_WITH_LATENESS = [
    *(name for name, job in SELF_CONTAINED_STREAMS.items() if job.takes_lateness),
    "site-warnings",
]

ARGUMENTS = {
    "--tables": {"required": True, "help": "the folder of the input tables"},
    "--output": {"required": True, "help": "the folder to write under"},
    "--provider": {"required": True},
    "--run-time": {
        "type": utc,
        "help": "UTC; now if left out. Give it again to resume a run",
    },
    "--network": {"help": "a folder made by build-network; else the rasters are used"},
    "--documents": {
        "help": "also write each product here as one file with a fixed name"
    },
    "--site": {
        "help": "also keep the map's files here, at addresses that never change"
    },
    "--landing": {
        "help": "read the raw feeds in this folder instead of the status table"
    },
}


def build_network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the river network once, for other commands to load."""
    refresh.read_rasters(spark, args.tables).store(args.output)


def refresh_impact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish the impacted reaches and points of all providers."""
    run = _run(args)
    if args.landing:
        report = refresh.refresh_from_landing(
            spark, args.landing, args.tables, args.output, run, args.network, args.site
        )
    else:
        report = refresh.refresh(
            spark, args.tables, args.output, run, args.network, args.site
        )
    print(report)
    return INCOMPLETE if report.missing else 0


def refresh_provider(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish one provider's reaches, archive copy, points and histories."""
    site = history.refresh_provider(
        spark, args.provider, args.tables, args.output, _run(args), args.network
    )
    if args.documents:
        site.export_documents(args.documents)


def publish_histories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the discharge and offline histories of all providers."""
    inputs = Inputs(spark, args.tables)
    publication = Publication(spark, args.output)
    if args.with_pages:
        pages = inputs.table("alert_pages")
        history.publish_histories_from_pages(
            pages, inputs.alerts(), args.output, _run(args)
        )
    else:
        history.publish_histories(inputs.alerts(), publication, _run(args))
    if args.documents:
        history.export_histories(publication, args.documents)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the reaches of every stored snapshot that the archive lacks."""
    rivers = refresh.load_rivers(spark, args.tables, args.network)
    status_df = Inputs(spark, args.tables).status()
    archive_cls = MapArchive if args.for_map else ReachArchive
    n_added = history.archive_snapshots(
        status_df, rivers, archive_cls(spark, args.output)
    )
    print(f"archived {n_added} snapshots")


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the lines that the map had for a provider at a past time."""
    MapArchive(spark, args.archive).read_entry(args.provider, args.at).show(truncate=80)


def reproject(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert GeoJSON files from the national grid to longitude and latitude."""
    layers.convert_layers(spark, args.layers, args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive below INBOX/<table name>."""
    job = _build_stream_job(Inputs(spark, args.tables), args)
    job.follow(args.inbox, args.every, args.max_files).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query, and show its first rows or save it as Parquet."""
    query_fn = catalogue()[args.name]
    options = {
        name: value for name in ("as_of", "network") if (value := getattr(args, name))
    }
    if unsupported := options.keys() - inspect.signature(query_fn).parameters.keys():
        raise SystemExit(f"{args.name} takes no --{min(unsupported).replace('_', '-')}")
    result_df = query_fn(spark, args.tables, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "stream"
        and args.lateness
        and args.job not in STREAMS_WITH_LATENESS
    ):
        parser.error(f"{args.job} always counts late rows and takes no --lateness")
    if args.command == "list":
        for name, query_fn in catalogue().items():
            print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")
        return 0
    return args.action(build_session(f"tailwater {args.command}"), args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailwater")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name: str, action, *arguments: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for argument in arguments:
            command.add_argument(argument, **ARGUMENTS[argument])
        return command

    path_args = ("--tables", "--output")
    publish_args = ("--run-time", "--documents")
    add_command("build-network", build_network, *path_args)
    add_command(
        "refresh",
        refresh_impact,
        *path_args,
        "--run-time",
        "--site",
        "--network",
        "--landing",
    )
    add_command(
        "refresh-provider",
        refresh_provider,
        "--provider",
        *path_args,
        *publish_args,
        "--network",
    )
    add_command("reproject", reproject, "--output").add_argument(
        "layers", help="a folder of GeoJSON files"
    )

    command = add_command(
        "publish-histories", publish_histories, *path_args, *publish_args
    )
    command.add_argument(
        "--with-pages", action="store_true", help="add the alerts of alert_pages"
    )

    command = add_command("archive", archive, *path_args, "--network")
    command.add_argument(
        "--for-map", action="store_true", help="use the layout that replay reads"
    )

    command = add_command("replay", replay, "--provider")
    command.add_argument(
        "--archive", required=True, help="a folder made by archive --for-map"
    )
    command.add_argument("--at", required=True, type=utc, help="a UTC time")

    command = add_command("stream", stream, *path_args, "--network", "--site")
    command.add_argument("job", choices=STREAMS)
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--every", help="such as '15 minutes'; else it stops once caught up"
    )
    command.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )
    command.add_argument(
        "--lateness", help="such as '14 days': later rows may be ignored"
    )

    command = add_command("query", query, "--tables", "--network")
    command.add_argument("name", choices=catalogue(), metavar="name")
    command.add_argument("--as-of", type=utc, help="the UTC time to report on")
    command.add_argument("--save", help="a new folder for the whole result")
    return parser


def _run(args: argparse.Namespace) -> Run:
    return Run.at(args.run_time or datetime.now(timezone.utc).replace(microsecond=0))


def _build_stream_job(inputs: Inputs, args: argparse.Namespace) -> StreamJob:
    spark, root = inputs.spark, args.output
    if args.job in SELF_CONTAINED_STREAMS:
        return SELF_CONTAINED_STREAMS[args.job](spark, root, args.lateness)
    if args.job == "feeds":
        return status.FeedIngestJob(spark, root, inputs.table("providers"))
    rivers = refresh.load_rivers(spark, args.tables, args.network)
    if args.job == "impact":
        expected_providers = collect_provider_names(inputs.table("providers"))
        return status.ImpactRefreshJob(
            spark, root, rivers, expected_providers, args.site
        )
    sites = select_sites(inputs.features())
    return alerts.SiteWarningsJob(
        spark, root, inputs.positions(), sites, rivers, args.lateness
    )
