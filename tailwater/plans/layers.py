"""Reproject a folder of GeoJSON layers to longitude and latitude, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.payloads import parse_json_value, evaluate_once
from tailwater.operators.geometry import reproject_geometry_texts
from tailwater.session import materialize
from tailwater.sinks.documents import COLLECTION_FRAME, read_items, write_documents
from tailwater.sinks.geojson import feature_json_expr
from tailwater.sinks.keyed_table import KeyedTable
from tailwater.sources.geojson import (
    FEATURE_ARRAY_EXPR,
    read_collections,
    extract_feature_fields,
    repartition_features,
)
from tailwater.sources.tables import with_provider_folder
from tailwater.text_files import with_line_numbers, write_named_files

QUARANTINE_SCHEMA = "path string, feature_idx int, reason string, payload string"
# Matches a GeoJSON position in the format this job writes.
POSITION_PATTERN = r"\[([-\d.E]+),([-\d.E]+)\]"


def convert_layers(spark: SparkSession, layers_dir: str, output: str) -> None:
    """Reproject each readable file in ``layers_dir`` to WGS84, at the same path under ``output``.

    Feature order, ids and properties are preserved. A geometry with any invalid part is set to
    null. Such features, and files without a feature array, are recorded in ``quarantine``.
    """
    documents = materialize(
        read_collections(spark, layers_dir)
        .selectExpr("path", "payload", evaluate_once(FEATURE_ARRAY_EXPR, "features"))
        .selectExpr(
            "path", "features", "IF(features IS NULL, payload, NULL) AS payload"
        )
    )
    key = ["path", "feature_idx"]
    raw_features = documents.selectExpr(
        "path", "posexplode(features) AS (feature_idx, payload)"
    )
    features = materialize(
        reproject_geometry_texts(
            extract_feature_fields(repartition_features(raw_features, "path")), key
        ).selectExpr(
            *key,
            "fault AS reason",
            "IF(fault IS NULL, NULL, payload) AS payload",
            f"{feature_json_expr('geometry')} AS text",
        )
    )
    unreadable_documents = documents.where("features IS NULL").selectExpr(
        "path", "int(NULL) AS feature_idx", "'unreadable_document' AS reason", "payload"
    )
    invalid_features = features.where("reason IS NOT NULL").drop("text")
    quarantine(spark, output).replace(unreadable_documents.union(invalid_features))
    items = features.selectExpr("path", "0 AS section", "feature_idx AS place", "text")
    write_documents(
        items, documents.where("features IS NOT NULL"), COLLECTION_FRAME, output
    )


def quarantine(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of records rejected by the last conversion to ``output``, by input path."""
    return KeyedTable(spark, f"{output}/_quarantine", QUARANTINE_SCHEMA, [])


def describe_layers(spark: SparkSession, output: str) -> DataFrame:
    """Return each converted feature's index, id, name, type, position count and first position."""
    feature_expr = parse_json_value(
        "text", "id string, properties string, geometry string"
    )
    first_position_exprs = {
        name: f"try_cast(regexp_extract(geometry, r'{POSITION_PATTERN}', {group}) AS double)"
        for group, name in enumerate(("first_lon", "first_lat"), start=1)
    }
    items = read_items(spark, output).selectExpr(
        "path", "place", f"inline(array({feature_expr}))"
    )
    summary = items.select(
        "path",
        "place",
        *aliased_exprs(
            feature_id="id",
            name=parse_json_value("properties", "name string") + ".name",
            geometry_type=parse_json_value("geometry", "type string") + ".type",
            n_positions=f"bigint(coalesce(regexp_count(geometry, r'{POSITION_PATTERN}'), 0))",
            **first_position_exprs,
        ),
    )
    return with_line_numbers(summary).selectExpr(
        "path", "int(line_no) AS feature_idx", "* EXCEPT (path, line_no)"
    )


def export_collections(collections: DataFrame, output_dir: str) -> None:
    """Write stored collections unchanged to ``<provider>/<collection_id>.geojson``."""
    files = with_provider_folder(collections).selectExpr(
        "concat(folder, '/', collection_id, '.geojson') AS path",
        "coalesce(payload, '') AS text",
    )
    write_named_files(files, output_dir)
