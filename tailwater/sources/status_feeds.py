"""Parse the providers' live feeds from three record layouts into a common status schema."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import normalize_text, aliased_exprs, text_literal
from tailwater.functions.payloads import (
    parse_csv_record,
    parse_json_object,
    parse_json_value,
    parse_double,
    evaluate_once,
)
from tailwater.functions.times import ISO_SECONDS_FORMAT, parse_utc, format_utc
from tailwater.operators.status import deduplicate_status
from tailwater.schemas import MONITOR_KEY, STATES
from tailwater.session import materialize
from tailwater.sources.tables import join_provider, with_provider_folder
from tailwater.storage import Folder
from tailwater.text_files import with_line_numbers, read_lines, write_named_files

FIELDS = ["id", "name", "permit", "x", "y", "status", "last_stop"]
STATUS_SCHEMA = (
    "provider string, monitor_id string, snapshot_ts timestamp, name string, permit string, "
    "x double, y double, state string, last_discharge_stop timestamp, record_id bigint"
)
QUARANTINE_SCHEMA = "line_id bigint, provider string, snapshot_ts timestamp, reason string, payload string"
QUARANTINE_COLUMNS = ["line_id", "provider", "snapshot_ts", "reason", "payload"]

# Valid range of epoch milliseconds, covering the years 1 to 9999.
MILLIS_RANGE = "-62135596800000 AND 253402300799999"

# Poll folders are named by UTC timestamp, e.g. 20240130T170509, with optional fractional seconds.
POLL_NAME = "yyyyMMdd'T'HHmmss[.SSSSSS]"
POLL_SHAPE = r"\d{8}T\d{6}(\.\d{1,6})?"
LINE_IDS_PER_FILE = 1 << 20
# Spark treats these characters in a path as glob syntax unless they are backslash-escaped.
GLOB_METACHAR_PATTERN = r"[\\*?\[\]{}]"
# Newlines within a landed record are encoded as this Unicode noncharacter. Feeds must not send it.
NEWLINE_PLACEHOLDER = "\ufdd0"


@dataclass(frozen=True)
class FeedLayout:
    """Parsing rules for one feed layout's monitor records. The expressions are Spark SQL.

    ``record`` parses ``payload`` into a struct of the ``FIELDS`` as strings, or null if the line is
    malformed. ``status_words`` are the feed's raw values for discharging, idle and offline.
    ``stop_time`` parses the ``last_stop`` string into a timestamp, or null if it is invalid.
    """

    file_format: str
    record: str
    status_words: tuple[str, str, str]
    stop_time: str


Layouts = Mapping[str, FeedLayout]


def _nested_record_expr() -> str:
    """Parse attributes and geometry separately, so a malformed geometry only nulls the position."""
    outer_expr = parse_json_object("payload", "attributes string, geometry string")
    attributes_expr = parse_json_value(
        "o.attributes",
        "id string, name string, permit string, status string, last_stop string",
    )
    geometry_expr = parse_json_value("o.geometry", "x string, y string")
    fields = ", ".join(
        f"'{name}', {'g' if name in ('x', 'y') else 'a'}.{name}" for name in FIELDS
    )
    flattened_expr = f"zip_with(array({attributes_expr}), array({geometry_expr}), (a, g) -> named_struct({fields}))[0]"
    return (
        f"transform(array({outer_expr}), o -> IF(o IS NULL, NULL, {flattened_expr}))[0]"
    )


LAYOUTS = {
    "flat": FeedLayout(
        file_format="json",
        record=parse_json_object(
            "payload", ", ".join(f"{name} string" for name in FIELDS)
        ),
        status_words=("Discharging", "Not discharging", "Offline"),
        stop_time=parse_utc(
            "last_stop", r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", ISO_SECONDS_FORMAT
        ),
    ),
    "nested": FeedLayout(
        file_format="json",
        record=_nested_record_expr(),
        status_words=("1", "0", "-1"),
        stop_time=f"""IF(try_cast(last_stop AS bigint) BETWEEN {MILLIS_RANGE},
            timestamp_millis(bigint(last_stop)), NULL)""",
    ),
    "csv": FeedLayout(
        file_format="csv",
        record=parse_csv_record("payload", FIELDS),
        status_words=("SPILL", "DRY", "NO_SIGNAL"),
        stop_time=parse_utc(
            "last_stop", r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d", "dd/MM/yyyy HH:mm:ss"
        ),
    ),
}


def parse_lines(
    lines_df: DataFrame, providers_df: DataFrame, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Parse each line into the status columns, with a rejection ``reason`` for invalid lines.

    All layouts are parsed row by row in a single pass, so ``lines_df`` may also be a stream.
    """

    def build_layout_case(get_expr: Callable[[FeedLayout], str]) -> str:
        cases = (
            f"WHEN {text_literal(name)} THEN {get_expr(layout)}"
            for name, layout in layouts.items()
        )
        return f"CASE feed_layout {' '.join(cases)} END"

    return (
        join_provider(lines_df, providers_df, "left")
        .selectExpr(
            "*",
            evaluate_once(build_layout_case(lambda layout: layout.record), "record"),
        )
        .selectExpr("*", "record.*")
        .selectExpr(
            "*",
            f"{build_layout_case(_state_expr)} AS state",
            f"{build_layout_case(lambda layout: layout.stop_time)} AS last_discharge_stop",
        )
        .select(
            *("line_id", "provider", "snapshot_ts", "payload", "name", "permit"),
            *("state", "last_discharge_stop"),
            *aliased_exprs(
                monitor_id="id",
                x=parse_double("x"),
                y=parse_double("y"),
                reason="""CASE WHEN snapshot_ts IS NULL THEN 'no_poll_time'
                    WHEN record IS NULL THEN 'malformed'
                    WHEN id IS NULL OR id = '' THEN 'no_id'
                    WHEN state IS NULL THEN 'bad_status'
                    WHEN last_stop IS NOT NULL AND last_discharge_stop IS NULL THEN 'bad_time'
                    END""",
            ),
        )
    )


def get_valid_status(parsed_df: DataFrame) -> DataFrame:
    """Return a status row for each parsed line that passed validation."""
    return parsed_df.where("reason IS NULL").selectExpr(
        *MONITOR_KEY,
        *("snapshot_ts", "name", "permit", "x", "y", "state", "last_discharge_stop"),
        "line_id AS record_id",
    )


def get_deduplicated_status(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate valid status rows, keeping the last line per monitor and poll."""
    return deduplicate_status(get_valid_status(parsed_df))


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def get_superseded_lines(parsed_df: DataFrame) -> DataFrame:
    """Return valid lines superseded by a later duplicate, in the quarantine schema."""
    key_cols = [*MONITOR_KEY, "snapshot_ts"]
    valid_df = parsed_df.where("reason IS NULL")
    duplicate_keys_df = (
        valid_df.groupBy(*key_cols)
        .agg(*aliased_exprs(winner="max(line_id)", n="count(*)"))
        .where("n > 1")
    )
    return (
        valid_df.join(duplicate_keys_df, key_cols)
        .where("line_id < winner")
        .fillna({"reason": "superseded"})
        .select(*QUARANTINE_COLUMNS)
    )


def get_landed_poll_sizes(spark: SparkSession, landing_dir: str) -> dict[str, int]:
    """Return the size in bytes of each ``<provider>/<poll time>`` folder without opening files."""
    poll_sizes = Counter()
    for path, size in Folder(spark, landing_dir).sizes().items():
        poll_sizes["/".join(path.split("/")[:2])] += size
    return dict(poll_sizes)


def read_landed_lines(
    spark: SparkSession, landing_dir: str, polls: Sequence[str] | None = None
) -> DataFrame:
    """Read the raw files in ``<landing_dir>/<provider>/<poll time>/``, one record per line.

    Payloads are not parsed here, so a malformed line cannot fail the read. ``line_id`` increases
    across a poll's files in file name order, so a correction must be in a file that sorts later.
    ``polls`` restricts the read to a subset of the polls listed by ``get_landed_poll_sizes``.
    """
    if polls is None:
        paths = [""] if Folder(spark, landing_dir).exists() else []
    else:
        paths = [re.sub(GLOB_METACHAR_PATTERN, r"\\\g<0>", poll) for poll in polls]
    lines_df = read_lines(spark, landing_dir, paths).selectExpr(
        "*", "substring_index(path, '/', 2) AS poll"
    )
    poll_name_expr = "substring_index(poll, '/', -1)"
    return with_line_numbers(lines_df, within="poll").selectExpr(
        "line_no AS line_id",
        "try_url_decode(replace(substring_index(poll, '/', 1), '+', '%2B')) AS provider",
        f"{parse_utc(poll_name_expr, POLL_SHAPE, POLL_NAME)} AS snapshot_ts",
        rf"replace(value, '{NEWLINE_PLACEHOLDER}', '\n') AS payload",
    )


def land_lines(
    lines_df: DataFrame,
    providers_df: DataFrame,
    landing_dir: str,
    layouts: Layouts = LAYOUTS,
) -> None:
    """Write stored lines to raw landing files in their original order, e.g. for reprocessing."""
    formats = ", ".join(
        f"{text_literal(name)}, '{layout.file_format}'"
        for name, layout in layouts.items()
    )
    file_number_expr = (
        f"lpad(floor(line_id / {LINE_IDS_PER_FILE}) + {1 << 43}, 14, '0')"
    )
    path_expr = f"""concat_ws('/', folder, {format_utc("snapshot_ts", POLL_NAME)},
        concat_ws('.', {file_number_expr}, map({formats})[feed_layout]))"""
    output_df = join_provider(lines_df, with_provider_folder(providers_df)).selectExpr(
        f"{path_expr} AS path",
        "line_id",
        rf"concat(replace(coalesce(payload, ''), '\n', '{NEWLINE_PLACEHOLDER}'), '\n') AS text",
    )
    write_named_files(output_df, landing_dir, ["line_id"])


def read_status(
    spark: SparkSession,
    landing_dir: str,
    providers_df: DataFrame,
    layouts: Layouts = LAYOUTS,
    polls: Sequence[str] | None = None,
) -> DataFrame:
    """Read all providers' landed feeds, apply ``parse_lines`` and materialize the result."""
    return materialize(
        parse_lines(read_landed_lines(spark, landing_dir, polls), providers_df, layouts)
    )


def _state_expr(layout: FeedLayout) -> str:
    cases = (
        f"WHEN {text_literal(raw_status.lower())} THEN '{state}'"
        for raw_status, state in zip(layout.status_words, STATES, strict=True)
    )
    return f"CASE {normalize_text('status')} {' '.join(cases)} END"
