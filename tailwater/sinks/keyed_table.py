"""A Parquet table with batch upserts, for clusters without a transactional table format.

Each batch writes a new folder and then commits a manifest of the active folders. Writes are
therefore atomic and idempotent: a batch replayed with the same batch number is skipped.
History tables are partitioned by week, and a batch reads and compacts only the partitions it
affects. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tailwater.functions.columns import floor_to, aliased_exprs
from tailwater.functions.times import DAY
from tailwater.operators.sequences import window_clause
from tailwater.session import materialize, unique_suffix
from tailwater.sources.tables import create_local_df
from tailwater.storage import CommitLog, Folder

WEEK = 7 * DAY
# Partition for rows with a null timestamp, and for all rows of a table without ``dated_by``.
UNDATED = -(1 << 31)
# Compact a partition once it has this many append or change folders, to keep reads cheap.
COMPACT_AFTER = 48


def week_partition_expr(time: str) -> str:
    """Build the SQL expression for a timestamp's partition: whole weeks since the Unix epoch."""
    return (
        f"coalesce(int({floor_to(f'unix_micros({time})', WEEK)} div {WEEK}), {UNDATED})"
    )


def collect_overlapping_weeks(df: DataFrame, first: str, last: str) -> set[int]:
    """Collect the weeks overlapping any row's time range. The date range bounds the result size."""
    ranges_df = df.selectExpr(
        f"{week_partition_expr(first)} AS low", f"{week_partition_expr(last)} AS high"
    ).distinct()
    return {week for low, high in ranges_df.collect() for week in range(low, high + 1)}


@dataclass
class _WeekPartition:
    """The folders of a weekly partition: base data, small appends, and changes to both."""

    base: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)
    changed: list[str] = field(default_factory=list)


@dataclass
class _TableManifest:
    version: int
    batch_no: int = -1
    last_folder: str | None = None
    weeks: dict[int, _WeekPartition] = field(default_factory=dict)


class KeyedTable:
    """A table whose rows are unique by ``keys``. Append-only tables need no keys.

    Each write takes a batch number, which defaults to the next one. ``dated_by`` is the timestamp
    column used for weekly partitioning. To move a row, delete it from its old partition.
    Writes rebalance by week to avoid small files. Disable ``regroup`` if batches come directly
    from a shuffle that has already sized their partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: list[str],
        dated_by: str | None = None,
        regroup: bool = True,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.dated_by = dated_by
        self.columns = StructType.fromDDL(schema).names
        self._regroup = regroup
        self._folder = Folder(spark, root)
        self._log = CommitLog(self._folder)

    def has_batch(self, batch_no: int | None) -> bool:
        return batch_no is not None and batch_no <= self._contents().batch_no

    def weeks(self) -> set[int]:
        return set(self._contents().weeks)

    def read(self, weeks: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given weeks. Later batches do not affect it."""
        partitions = self._contents().weeks
        return self._rows(
            {
                week: partition
                for week, partition in partitions.items()
                if weeks is None or week in weeks
            }
        )

    def around(
        self, df: DataFrame, time: str | None = None, margin: int = 0
    ) -> DataFrame:
        """Read a superset of the rows within ``margin`` microseconds of any ``time`` in ``df``.

        Each week is filtered by literal time bounds, which enables file skipping within partitions.
        """
        if not self.weeks():
            return self.read()
        micros = f"unix_micros({time or self.dated_by})"
        time_ranges = (
            df.where(f"{micros} IS NOT NULL")
            .groupBy(F.expr(floor_to(micros, WEEK)))
            .agg(
                *aliased_exprs(
                    low=f"min({micros}) - {margin}", high=f"max({micros}) + {margin}"
                )
            )
            .collect()
        )
        weeks = {
            week
            for _, low, high in time_ranges
            for week in range(low // WEEK, high // WEEK + 1)
        }
        predicates = (
            f"{self.dated_by} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
            for _, low, high in time_ranges
        )
        return self.read(weeks).where(" OR ".join(predicates) or "false")

    def last_batch(self) -> DataFrame:
        """Read the rows written by the latest batch."""
        folder_name = self._contents().last_folder
        return (
            self._scan(folder_name).select(*self.columns)
            if folder_name
            else self.read(weeks=())
        )

    def earlier_batches(self, weeks: Collection[int]) -> DataFrame:
        """Read ``weeks`` of an append-only table, excluding ``last_batch`` unless compacted."""
        manifest = self._contents()
        folders = {
            week: [
                name
                for name in partition.base + partition.appended
                if name != manifest.last_folder
            ]
            for week, partition in manifest.weeks.items()
            if week in weeks
        }
        return self._load(folders).select(*self.columns)

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        if manifest := self._begin(batch_no):
            manifest.last_folder, weeks = self._write(df, manifest)
            manifest.weeks = {
                week: _WeekPartition([manifest.last_folder]) for week in weeks
            }
            self._commit(manifest)

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append rows. Their keys must never have existed in the table."""
        if manifest := self._begin(batch_no):
            manifest.last_folder, weeks = self._write(df, manifest)
            for week in weeks:
                manifest.weeks.setdefault(week, _WeekPartition()).appended.append(
                    manifest.last_folder
                )
            self._commit(self._compacted(manifest, weeks))

    def upsert(
        self, df: DataFrame, batch_no: int | None = None, delete_if: str = "false"
    ) -> None:
        """Upsert rows by key, and delete the keys of rows that match ``delete_if``.

        If a batch both writes and deletes a key, the write takes precedence.
        """
        if manifest := self._begin(batch_no):
            manifest.last_folder, weeks = self._write(df, manifest, delete_if)
            for week in weeks:
                if week in manifest.weeks:
                    manifest.weeks[week].changed.append(manifest.last_folder)
                else:
                    manifest.weeks[week] = _WeekPartition([manifest.last_folder])
            self._commit(self._compacted(manifest, weeks))

    def merge(
        self, source_df: DataFrame, batch_no: int | None = None, **aggregates: str
    ) -> None:
        """Merge ``source_df`` into the existing rows by key, using one aggregate per column."""
        if self.has_batch(batch_no):
            return
        merged_df = source_df.groupBy(*self.keys).agg(*aliased_exprs(**aggregates))
        if self.weeks():
            incoming_df = materialize(merged_df)
            existing_df = self.around(incoming_df) if self.dated_by else self.read()
            existing_df = existing_df.alias("a").join(
                incoming_df.alias("b"),
                _null_safe_join_condition(self.keys),
                "left_semi",
            )
            merged_df = (
                existing_df.unionByName(incoming_df)
                .groupBy(*self.keys)
                .agg(*aliased_exprs(**aggregates))
            )
        self.upsert(merged_df, batch_no)

    def _compacted(
        self, manifest: _TableManifest, affected_weeks: list[int]
    ) -> _TableManifest:
        """Rewrite partitions with many changes, and compact accumulated appends in the others."""
        to_compact = {}
        for week in affected_weeks:
            partition = manifest.weeks[week]
            if len(partition.changed) >= COMPACT_AFTER:
                to_compact[week], manifest.weeks[week] = partition, _WeekPartition()
            elif len(partition.appended) >= COMPACT_AFTER:
                to_compact[week], partition.appended = (
                    _WeekPartition(partition.appended),
                    [],
                )
        if to_compact:
            folder_name, weeks = self._write(self._rows(to_compact), manifest)
            for week in weeks:
                manifest.weeks[week].base.append(folder_name)
        return manifest

    def _rows(self, weeks: dict[int, _WeekPartition]) -> DataFrame:
        folders = {
            week: partition.base + partition.appended
            for week, partition in weeks.items()
        }
        change_folders = {
            week: partition.changed
            for week, partition in weeks.items()
            if partition.changed
        }
        df = self._load(
            {
                week: names
                for week, names in folders.items()
                if week not in change_folders
            }
        )
        if change_folders:
            key_cols = [*self.keys, "_week"]
            latest_df = changes_df = self._load(change_folders)
            if any(len(names) > 1 for names in change_folders.values()):
                rank_expr = f"row_number() {window_clause(key_cols, ['_batch_no DESC', '_deleted'])} AS _rank"
                latest_df = (
                    changes_df.selectExpr("*", rank_expr)
                    .where("_rank = 1")
                    .drop("_rank")
                )
            # Use an anti join instead of ranking all rows, to preserve predicate pushdown.
            base_df = self._load(
                {week: folders[week] for week in change_folders}
            ).alias("a")
            df = df.union(
                base_df.join(
                    changes_df.alias("b"),
                    _null_safe_join_condition(key_cols),
                    "left_anti",
                )
            ).union(latest_df)
        return df.where("NOT _deleted").select(*self.columns)

    def _load(self, folders: dict[int, list[str]]) -> DataFrame:
        paths = [
            f"{name}/week={week}" for week, names in folders.items() for name in names
        ]
        return (
            self._scan(*paths)
            if paths
            else create_local_df(self.spark, [], self._stored_schema)
        )

    def _scan(self, *names: str) -> DataFrame:
        reader = self.spark.read.schema(self._stored_schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*map(self._folder.path, names))

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _week int, _deleted boolean, _batch_no bigint"

    def _write(
        self, df: DataFrame, manifest: _TableManifest, delete_if: str = "false"
    ) -> tuple[str, list[int]]:
        """Write ``df`` to a new folder and return the folder name and the weeks written."""
        folder_name = f"rows-{unique_suffix()}"
        observation = Observation()
        week_expr = (
            week_partition_expr(self.dated_by) if self.dated_by else f"int({UNDATED})"
        )
        metadata_cols = aliased_exprs(
            week=week_expr,
            _week=week_expr,
            _deleted=delete_if,
            _batch_no=f"{manifest.batch_no}L",
        )
        df = df.select(*self.columns, *metadata_cols)
        if self.dated_by and self._regroup:
            df = df.hint("rebalance", "week")
        df = df.observe(observation, F.collect_set("_week").alias("weeks"))
        df.write.partitionBy("week").parquet(self._folder.path(folder_name))
        return folder_name, observation.get["weeks"]

    def _begin(self, batch_no: int | None) -> _TableManifest | None:
        """Return the manifest for a batch to update, or None if the batch is already committed."""
        manifest = self._contents()
        if batch_no is not None and batch_no <= manifest.batch_no:
            return None
        manifest.batch_no = manifest.batch_no + 1 if batch_no is None else batch_no
        return manifest

    def _contents(self) -> _TableManifest:
        version, manifest_json = self._log.latest()
        manifest = _TableManifest(
            **json.loads(manifest_json or "{}") | {"version": version}
        )
        manifest.weeks = {
            int(week): _WeekPartition(**folders)
            for week, folders in manifest.weeks.items()
        }
        return manifest

    def _commit(self, manifest: _TableManifest) -> None:
        fields = asdict(manifest)
        read_version = fields.pop("version")
        self._log.append(json.dumps(fields), read_version)


def _null_safe_join_condition(keys: list[str]) -> Column:
    return F.expr(" AND ".join(f"a.{key} <=> b.{key}" for key in keys))
