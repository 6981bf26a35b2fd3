"""Publish products atomically, so readers see only each provider's latest complete result.

A run first *stages* its data in its own folder, then *releases* it by writing one small commit
file. Readers never see missing or partial data, a crash leaves the previous result in place,
and an empty result replaces the previous one like any other::

    runs/<run>-<attempt>/product=<name>/provider=<name>/   immutable data files
    manifest/<attempt>.json                                all completed uploads
    commits/<number>.json                                  the latest lists the published uploads
    <provider>_timestamp.txt                               the published snapshot's timestamp
    global_timestamp.txt                                   the last run that covered all providers

Concurrent writers are not supported. Cleanup of old run folders is left to the storage
retention policy.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from tailwater.formats import read_files, write_files
from tailwater.functions.columns import aliased_exprs, text_literal
from tailwater.functions.times import format_iso_seconds, utc
from tailwater.schemas import MAX_PROVIDERS
from tailwater.session import run_concurrently, unique_suffix
from tailwater.sources.tables import create_local_df
from tailwater.storage import CommitLog, Folder, escape_path_name

GLOBAL_TIMESTAMP_FILE = "global_timestamp.txt"
MANIFEST_SCHEMA = (
    "run_id string, provider string, product string, snapshot_ts timestamp, run_ts timestamp, "
    "n_rows bigint, path string"
)


@dataclass(frozen=True)
class Run:
    """A single job run. Restarts reuse the ``run_id`` to identify work that is already complete."""

    run_ts: datetime
    run_id: str

    @classmethod
    def at(cls, run_ts: datetime | str, run_id: str | None = None) -> Run:
        return cls(utc(run_ts), run_id or f"{utc(run_ts):%Y%m%dT%H%M%S}")


@dataclass(frozen=True)
class Upload:
    """One provider's partition of a product. ``path`` is relative to the publication root.

    ``revision`` increases when the snapshot receives corrections or additional data.
    """

    run_id: str
    provider: str
    product: str
    snapshot_ts: datetime
    run_ts: datetime
    n_rows: int
    path: str
    revision: int = 0

    def replaces(self, current: Upload | None) -> bool:
        return current is None or (self.snapshot_ts, self.run_ts) >= (
            current.snapshot_ts,
            current.run_ts,
        )


class Publication:
    """A folder of published products, as JSON lines or CSV.

    If ``compressed`` is set, new files are gzipped. Reads always support both gzip and plain files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "json",
        compressed: bool = False,
    ):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._log = CommitLog(self._folder)
        self._format = file_format
        self._compressed = compressed

    def stage(
        self,
        df: DataFrame,
        run: Run,
        products: Sequence[str],
        snapshots: Mapping[str, datetime],
    ) -> list[Upload]:
        """Write ``df`` partitioned by ``product`` and ``provider``, without publishing it yet.

        Return one upload per product for each provider in ``snapshots``, even if it is empty.
        Any other provider in ``df`` uses the run time as its snapshot timestamp.
        """
        attempt_dir = f"runs/{_sanitize_run_id(run.run_id)}-{unique_suffix()}"
        row_counts = self._write_counting(df, attempt_dir, len(products))
        default_snapshots = {provider: run.run_ts for _, provider in row_counts}
        uploads = []
        for provider, snapshot_ts in sorted(
            (default_snapshots | dict(snapshots)).items()
        ):
            for product in products:
                path = f"{attempt_dir}/product={escape_path_name(product)}/provider={escape_path_name(provider)}"
                n_rows = row_counts.get((product, provider), 0)
                if not n_rows:
                    self._folder.touch(f"{path}/part-00000.{self._format}")
                uploads.append(
                    Upload(
                        run.run_id,
                        provider,
                        product,
                        utc(snapshot_ts),
                        run.run_ts,
                        n_rows,
                        path,
                    )
                )
        return uploads

    def release(self, uploads: Sequence[Upload]) -> None:
        """Atomically publish staged uploads, skipping any older than the published snapshot."""
        version, commit_json = self._log.latest()
        published = {
            (upload.provider, upload.product): upload
            for upload in _deserialize_uploads(commit_json)
        }
        if uploads:
            self._folder.write_text(
                f"manifest/{unique_suffix()}.json", _serialize_uploads(uploads)
            )
            for upload in uploads:
                if upload.replaces(published.get((upload.provider, upload.product))):
                    published[upload.provider, upload.product] = upload
            self._log.append(_serialize_uploads(published.values()), after=version)
        # Check every provider's timestamp, which also repairs any left stale by an interrupted run.
        newest_first = sorted(
            published.values(), key=lambda upload: upload.snapshot_ts, reverse=True
        )
        oldest_ts_by_provider = {
            upload.provider: format_iso_seconds(upload.snapshot_ts)
            for upload in newest_first
        }
        run_concurrently(
            self.spark,
            [
                partial(self._folder.write_text, _timestamp_file(provider), timestamp)
                for provider, timestamp in oldest_ts_by_provider.items()
                if self.updated_at(provider) != timestamp
            ],
        )

    def mark_complete(self, run: Run) -> None:
        """Record that ``run`` completed for all providers. The global timestamp never decreases."""
        if format_iso_seconds(run.run_ts) > (self.completed_at() or ""):
            self._folder.write_text(
                GLOBAL_TIMESTAMP_FILE, format_iso_seconds(run.run_ts)
            )

    def visible(self, products: Sequence[str] | None = None) -> list[Upload]:
        """Return the currently published uploads."""
        published = _deserialize_uploads(self._log.latest()[1])
        return [
            upload
            for upload in published
            if products is None or upload.product in products
        ]

    def finished(
        self, run: Run, products: Sequence[str]
    ) -> dict[str, tuple[datetime, int]]:
        """Return the snapshot and revision of providers with all ``products`` published by ``run``."""
        versions_by_provider = defaultdict(list)
        for upload in self.visible(products):
            if upload.run_id == run.run_id:
                versions_by_provider[upload.provider].append(
                    (upload.snapshot_ts, upload.revision)
                )
        return {
            provider: min(versions)
            for provider, versions in versions_by_provider.items()
            if len(versions) == len(products)
        }

    def updated_at(self, provider: str) -> str | None:
        return self._folder.read_text(_timestamp_file(provider))

    def completed_at(self) -> str | None:
        return self._folder.read_text(GLOBAL_TIMESTAMP_FILE)

    def read(self, products: Sequence[str], schema: str) -> DataFrame:
        """Read the published rows with ``product`` and ``provider``, isolated from later runs."""
        partitions_by_attempt = defaultdict(list)
        for upload in self.visible(products):
            attempt_dir = upload.path.rsplit("/", 2)[0]
            partitions_by_attempt[attempt_dir].append(
                f"({text_literal(upload.product)}, {text_literal(upload.provider)})"
            )
        df = create_local_df(
            self.spark, [], f"{schema}, product string, provider string"
        )
        for attempt_dir, partitions in partitions_by_attempt.items():
            published_df = self._load(attempt_dir, schema).where(
                f"(product, provider) IN ({', '.join(partitions)})"
            )
            df = df.unionByName(published_df)
        return df

    def manifest(self) -> DataFrame:
        """Return the completed uploads of all runs, whether or not they are currently published."""
        if not self._folder.exists("manifest"):
            return create_local_df(self.spark, [], MANIFEST_SCHEMA)
        reader = self.spark.read.schema(MANIFEST_SCHEMA)
        return reader.json(self._folder.path("manifest"), multiLine=True)

    def _load(self, attempt_dir: str, schema: str) -> DataFrame:
        full_schema = f"{schema}, product string, provider string"
        return read_files(
            self.spark, self._folder.path(attempt_dir), self._format, full_schema
        )

    def _write_counting(
        self, df: DataFrame, attempt_dir: str, n_products: int
    ) -> dict[tuple[str, ...], int]:
        """Write ``df`` and count its rows per product and provider in the same pass."""
        # The sketch is exact because its capacity exceeds the maximum number of pairs allowed.
        max_pairs = n_products * MAX_PROVIDERS
        observation = Observation()
        counts_expr = f"approx_top_k(concat(product, '/', provider), {max_pairs + 1}, {2 * max_pairs})"
        observed_df = df.observe(observation, *aliased_exprs(sizes=counts_expr))
        path = self._folder.path(attempt_dir)
        write_files(
            observed_df,
            path,
            self._format,
            "product",
            "provider",
            compressed=self._compressed,
        )
        if len(counts := observation.get["sizes"]) > max_pairs:
            raise ValueError(
                f"more than {MAX_PROVIDERS} providers; split them over several runs"
            )
        return {tuple(pair.split("/", 1)): n_rows for pair, n_rows in counts}


def _sanitize_run_id(run_id: str) -> str:
    return "".join(c if c.isalnum() else "-" for c in run_id)


def _timestamp_file(provider: str) -> str:
    return f"{escape_path_name(provider)}_timestamp.txt"


def _serialize_uploads(uploads: Iterable[Upload]) -> str:
    return json.dumps(
        [asdict(upload) for upload in uploads], default=datetime.isoformat, indent=1
    )


def _deserialize_uploads(uploads_json: str | None) -> list[Upload]:
    return [
        Upload(**entry | {name: utc(entry[name]) for name in ("snapshot_ts", "run_ts")})
        for entry in json.loads(uploads_json or "[]")
    ]
