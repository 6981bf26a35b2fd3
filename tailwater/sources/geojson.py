"""Parse user-supplied GeoJSON collections into a feature table.

Every valid geometry gets ``parts``: its coordinates nested to the depth of a MultiPolygon, so
that a single typed column can represent all supported geometry types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwater.functions.columns import is_finite, aliased_exprs
from tailwater.functions.payloads import (
    parse_json_object,
    parse_json_value,
    evaluate_once,
)
from tailwater.schemas import FEATURE_KEY
from tailwater.session import get_parallelism
from tailwater.sources.tables import create_local_df
from tailwater.storage import Folder
from tailwater.text_files import read_lines

# Coordinate array nesting depth for each supported geometry type.
COORDINATE_DEPTHS = {
    "Point": 1,
    "MultiPoint": 2,
    "LineString": 2,
    "MultiLineString": 3,
    "Polygon": 3,
    "MultiPolygon": 4,
}
# Large documents are distributed across tasks in chunks of this many features.
FEATURES_PER_CHUNK = 1000
PARTS_TYPE = "array<array<array<array<double>>>>"
WRAP_DEPTH_EXPR = "CASE geometry_type {} END".format(
    " ".join(
        f"WHEN '{name}' THEN {4 - depth}" for name, depth in COORDINATE_DEPTHS.items()
    )
)
FEATURE_ARRAY_EXPR = (
    parse_json_object("payload", "features array<string>") + ".features"
)


def read_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the relative ``path`` and the ``payload`` of every file under a folder."""
    # Spark's readers skip empty files, but these must be reported as unreadable.
    empty_files = [
        (path, "") for path, size in Folder(spark, folder).sizes().items() if not size
    ]
    non_empty_df = (
        read_lines(spark, folder, whole=True)
        .where("value != ''")
        .select("path", "value")
    )
    return create_local_df(spark, empty_files, "path string, payload string").union(
        non_empty_df
    )


def parse_collections(collections_df: DataFrame) -> DataFrame:
    """Return one row per feature, plus one with a null ``feature_idx`` per unreadable document.

    ``fault`` is 'unreadable_document', 'unsupported_geometry', 'malformed_coordinates' or null.
    """
    raw_features_df = (
        collections_df.selectExpr("*", evaluate_once(FEATURE_ARRAY_EXPR, "features"))
        .selectExpr(
            "collection_id",
            "provider",
            "features IS NOT NULL AS readable",
            "posexplode(coalesce(features, array(payload))) AS (feature_idx, payload)",
        )
        .selectExpr(
            "collection_id",
            "IF(readable, feature_idx, NULL) AS feature_idx",
            "provider",
            "payload",
        )
    )
    return parse_features(repartition_features(raw_features_df, "collection_id"))


def repartition_features(df: DataFrame, document_col: str) -> DataFrame:
    """Repartition features by document and chunk, so large documents are parsed in parallel."""
    chunk_idx = F.expr(f"feature_idx div {FEATURES_PER_CHUNK}")
    return df.repartition(get_parallelism(df.sparkSession), document_col, chunk_idx)


def parse_features(df: DataFrame) -> DataFrame:
    """Parse each ``payload`` as a single feature and add the feature table columns."""
    return parse_geometries(extract_feature_fields(df)).selectExpr(
        *df.columns,
        *("geometry_type", "coordinates", "id", "properties", "parts"),
        "IF(feature_idx IS NULL, 'unreadable_document', fault) AS fault",
    )


def extract_feature_fields(df: DataFrame) -> DataFrame:
    """Extract ``id``, ``properties`` and ``geometry`` from each ``payload`` as JSON strings."""
    feature_expr = parse_json_value(
        "payload", "id variant, properties string, geometry string"
    )
    is_object = "json_object_keys(feature.properties) IS NOT NULL"
    return df.selectExpr("*", evaluate_once(feature_expr, "feature")).selectExpr(
        *df.columns,
        "to_json(feature.id) AS id",
        f"IF({is_object}, feature.properties, NULL) AS properties",
        "feature.geometry",
    )


def parse_geometries(df: DataFrame) -> DataFrame:
    """Parse and validate the ``geometry`` JSON string.

    Adds ``geometry_type``, ``coordinates``, ``members``, ``parts`` and ``fault``.
    """
    geometry_expr = parse_json_value(
        "geometry", "type string, coordinates string, geometries string"
    )
    wrapped_expr = f"concat(repeat('[', {WRAP_DEPTH_EXPR}), coordinates, repeat(']', {WRAP_DEPTH_EXPR}))"
    is_valid = f"""forall(flatten(flatten(wrapped)),
        p -> {is_finite("get(p, 0)")} AND {is_finite("get(p, 1)")})"""
    return (
        df.selectExpr(
            "*",
            f"inline(array({geometry_expr})) AS (geometry_type, coordinates, members)",
        )
        .selectExpr(
            "*", evaluate_once(parse_json_value(wrapped_expr, PARTS_TYPE), "wrapped")
        )
        .select(
            *df.columns,
            *("geometry_type", "coordinates", "members"),
            *aliased_exprs(
                parts=f"IF({is_valid}, wrapped, NULL)",
                fault=f"""CASE WHEN geometry IS NULL THEN NULL
                    WHEN {WRAP_DEPTH_EXPR} IS NULL THEN 'unsupported_geometry'
                    WHEN coordinates RLIKE r'\\A\\[\\s*]\\z' OR {is_valid} THEN NULL
                    ELSE 'malformed_coordinates' END""",
            ),
        )
    )


def read_features(collections_df: DataFrame) -> DataFrame:
    """Return features from readable documents, with IDs, properties and coordinates as JSON."""
    return (
        parse_collections(collections_df)
        .where("feature_idx IS NOT NULL")
        .drop("payload")
    )


def select_sites(features_df: DataFrame) -> DataFrame:
    """Select Point features with ``x`` and ``y``, which are null for invalid points."""
    return features_df.where("geometry_type = 'Point'").selectExpr(
        *FEATURE_KEY, "provider", "parts[0][0][0][0] AS x", "parts[0][0][0][1] AS y"
    )


def select_areas(features_df: DataFrame) -> DataFrame:
    """Select Polygon and MultiPolygon features, including invalid ones."""
    return features_df.where("geometry_type IN ('Polygon', 'MultiPolygon')").select(
        *FEATURE_KEY, "provider", "parts"
    )
