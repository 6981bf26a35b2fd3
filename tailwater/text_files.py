"""Write text files to explicit paths, and read them line by line along with their paths."""

from __future__ import annotations

import os
import posixpath
import shutil
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from tailwater.functions.columns import aliased_exprs
from tailwater.operators.sequences import PRECEDING_FRAME, window_clause, slice_by_size
from tailwater.session import (
    SLICE_BYTES,
    materialize,
    materialize_lookup,
    get_parallelism,
    unique_suffix,
)
from tailwater.sources.tables import create_local_df
from tailwater.storage import Folder, resolve_filesystem, replacing

LINE_SCHEMA = "path string, place struct<split: bigint, row: bigint>, value string"
PART_SCHEMA = "path string, slice bigint, part string, size bigint"
SLICE_KEY = ["path", "slice"]
# PyArrow type names of the file systems that support concurrent writes to a single file.
SEEKABLE_FILESYSTEMS = ("local",)
COPY_BUFFER_BYTES = 1 << 20


def write_named_files(
    df: DataFrame, root: str, order_by: Sequence[str] = (), text_expr: str = "text"
) -> None:
    """Write one file per ``path`` under ``root`` by concatenating the ``text`` column of its rows.

    With ``order_by``, large files are split into slices, which are sorted and written as part files
    in parallel, and then merged. ``text_expr`` may extend each row's text, including with a window
    partitioned by ``SLICE_KEY``. Existing files are replaced atomically.
    """
    spark = df.sparkSession
    output = Folder(spark, root)
    output.make("")
    root_uri = output.uri()
    staging_dir = f"_parts-{unique_suffix()}"

    def write_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = resolve_filesystem(root_uri)
        for (path, slice_id), chunks in groupby(
            _concat_by_slice(batches), itemgetter(0)
        ):
            if slice_id is None:
                with replacing(filesystem, f"{base_dir}/{path}") as file:
                    file.writelines(chunk for _, chunk in chunks)
                continue
            part = f"{staging_dir}/{unique_suffix()}.zst"
            with filesystem.open_output_stream(f"{base_dir}/{part}") as file:
                size = sum(file.write(chunk) for _, chunk in chunks)
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "slice": slice_id, "part": part, "size": size}]
            )

    sliced = df.selectExpr("*", "int(NULL) AS slice")
    n_boundaries = 0
    if order_by:
        sliced, n_boundaries = slice_by_size(
            materialize(df),
            ["path"],
            list(order_by),
            "octet_length(text)",
            SLICE_BYTES.get(spark),
        )
    parts = (
        sliced.repartition(max(get_parallelism(spark), n_boundaries), *SLICE_KEY)
        .selectExpr(*SLICE_KEY, *order_by, f"{text_expr} AS text")
        .sortWithinPartitions(*SLICE_KEY, *order_by)
        .select(*SLICE_KEY, "text")
        .mapInArrow(write_slices, PART_SCHEMA)
    )
    if not n_boundaries:
        parts.write.format("noop").save(mode="append")
        return
    filesystem, base_dir = resolve_filesystem(root_uri)
    filesystem.create_dir(f"{base_dir}/{staging_dir}")
    try:
        if filesystem.type_name in SEEKABLE_FILESYSTEMS:
            _merge_parts_at_offsets(materialize(parts), root_uri, staging_dir)
        else:
            _merge_parts_by_appending(materialize(parts), root_uri)
    finally:
        filesystem.delete_dir(f"{base_dir}/{staging_dir}")


def read_lines(
    spark: SparkSession, root: str, names: Sequence[str] = ("",), whole: bool = False
) -> DataFrame:
    """Read the named files or directories under ``root`` as a ``path`` and ``value`` per line.

    ``place`` orders the lines within a file. With ``whole``, each file is read as a single value.
    """
    if not names:
        return create_local_df(spark, [], LINE_SCHEMA)
    folder = Folder(spark, root)
    lines = spark.read.text(
        [folder.path(name) for name in names],
        whole,
        lineSep="\n",
        recursiveFileLookup=True,
    )
    encoded_path = r"regexp_replace(_metadata.file_path, r'^[^/]*(//[^/]*)?', '')"
    prefix_len = len(unquote(urlsplit(folder.uri()).path)) + 1
    return lines.selectExpr(
        f"substr(url_decode(replace({encoded_path}, '+', '%2B')), {prefix_len + 1}) AS path",
        "struct(_metadata.file_block_start split, monotonically_increasing_id() row) AS place",
        "value",
    )


def with_line_numbers(lines: DataFrame, within: str = "path") -> DataFrame:
    """Add a zero-based ``line_no`` that continues across files sharing the ``within`` column value.

    The running total uses only per-split line counts, to avoid shuffling a whole file to one task.
    """
    lines = materialize(lines.selectExpr("*", "place.*").drop("place"))
    split_key = [*dict.fromkeys([within, "path"]), "split"]
    splits = lines.groupBy(*split_key).agg(
        *aliased_exprs(n="count(*)", last="max(row)")
    )
    offset = (
        f"sum(n) OVER (PARTITION BY {within} ORDER BY path, split) - 1 - last AS shift"
    )
    with_offsets = lines.join(
        materialize_lookup(splits.selectExpr(*split_key, offset)), split_key
    )
    return with_offsets.selectExpr(
        "* EXCEPT (split, row, shift)", "row + shift AS line_no"
    )


def _concat_by_slice(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.Buffer]]:
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist() for name in SLICE_KEY
        )
        slice_ends = sorted(set().union(*run_ends))
        texts = pa.ListArray.from_arrays([0, *slice_ends], batch["text"])
        for end, chunk in zip(
            slice_ends, pc.binary_join(texts, pa.scalar("", batch["text"].type))
        ):
            yield tuple(
                batch[name][end - 1].as_py() for name in SLICE_KEY
            ), chunk.as_buffer()


def _merge_parts_at_offsets(parts: DataFrame, root_uri: str, staging_dir: str) -> None:
    """Copy parts in parallel to their offsets in temporary files, then rename those into place."""

    def copy_part(row: Row) -> None:
        filesystem, base_dir = resolve_filesystem(root_uri)
        fd = os.open(f"{base_dir}/{row.draft}", os.O_WRONLY | os.O_CREAT, 0o666)
        with open(fd, "wb") as file, filesystem.open_input_stream(
            f"{base_dir}/{row.part}"
        ) as part:
            file.seek(row.offset)
            # Lock the byte range, or a network mount may write whole pages over an adjacent part.
            os.lockf(fd, os.F_LOCK, row.size)
            shutil.copyfileobj(part, file, COPY_BUFFER_BYTES)

    staged = parts.selectExpr(
        "*", f"concat('{staging_dir}/', sha2(path, 256)) AS draft"
    )
    offset = f"coalesce(sum(size) {window_clause(['path'], ['slice'], PRECEDING_FRAME)}, 0) AS offset"
    staged.selectExpr("*", offset).repartition(
        get_parallelism(parts.sparkSession)
    ).foreach(copy_part)
    filesystem, base_dir = resolve_filesystem(root_uri)
    for path, temp_path in staged.where("slice = 0").select("path", "draft").collect():
        filesystem.create_dir(posixpath.dirname(f"{base_dir}/{path}"))
        filesystem.move(f"{base_dir}/{temp_path}", f"{base_dir}/{path}")


def _merge_parts_by_appending(parts: DataFrame, root_uri: str) -> None:
    """Merge each file's parts in one task with a buffered copy, for single-writer file systems."""

    def copy_parts(row: Row) -> None:
        filesystem, base_dir = resolve_filesystem(root_uri)
        with replacing(filesystem, f"{base_dir}/{row.path}") as file:
            for name in row.parts:
                with filesystem.open_input_stream(f"{base_dir}/{name}") as part:
                    shutil.copyfileobj(part, file, COPY_BUFFER_BYTES)

    sorted_parts = "sort_array(collect_list(struct(slice, part))).part"
    by_path = parts.repartition(get_parallelism(parts.sparkSession), "path").groupBy(
        "path"
    )
    by_path.agg(*aliased_exprs(parts=sorted_parts)).foreach(copy_parts)
