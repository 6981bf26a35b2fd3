"""Write and read results as GeoJSON features in WGS84 (RFC 7946).

Features are newline-delimited so that tasks can write and read them in parallel.
``sinks.documents`` combines them into single FeatureCollection files for clients that need them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.payloads import parse_json_value
from tailwater.operators.geometry import GEOMETRY_JSON_EXPR
from tailwater.schemas import FEATURE_KEY, SCENARIOS
from tailwater.sinks.publication import Publication
from tailwater.sources.geojson import parse_features

POINTS, REACHES = "points", "reaches"
POINT_SCHEMA = """geometry struct<coordinates: array<double>>, properties struct<node_id: bigint,
    n_upstream: bigint, upstream_m2: bigint, per_km2: double, labels: array<string>>"""
REACH_SCHEMA = """geometry struct<coordinates: array<array<double>>>,
    properties struct<reach_id: bigint, length_m: double, node_ids: array<bigint>>"""


def product_names(kind: str, scenarios: Sequence[str] = SCENARIOS) -> list[str]:
    return [f"{kind}_{scenario}" for scenario in scenarios]


def build_point_features(points_df: DataFrame) -> DataFrame:
    """Convert impact points with ``scenario``, ``lon`` and ``lat`` to features for staging."""
    properties = "node_id, n_upstream, upstream_m2, per_km2, labels"
    return _build_features(points_df, POINTS, "Point", "array(lon, lat)", properties)


def build_reach_features(reaches_df: DataFrame) -> DataFrame:
    """Convert the reaches of each provider and scenario to LineString features for staging."""
    return _build_features(
        reaches_df, REACHES, "LineString", "coordinates", "reach_id, length_m, node_ids"
    )


def read_points(
    publication: Publication, scenarios: Sequence[str] = SCENARIOS
) -> DataFrame:
    """Read the currently published impact points."""
    return _read_published_features(
        publication, POINTS, POINT_SCHEMA, scenarios
    ).selectExpr(
        "* EXCEPT (coordinates)", "coordinates[0] AS lon", "coordinates[1] AS lat"
    )


def read_reaches(
    publication: Publication, scenarios: Sequence[str] = SCENARIOS
) -> DataFrame:
    """Read the currently published reaches."""
    return _read_published_features(publication, REACHES, REACH_SCHEMA, scenarios)


def feature_json_expr(geometry_expr: str, *extra_cols: str) -> str:
    """Build SQL to serialize ``id``, ``properties``, geometry and extra columns as a JSON line."""
    extra_members = "".join(f"""',"{name}":', {name}, """ for name in extra_cols)
    json_expr = f"""concat('{{"type":"Feature"', {extra_members}coalesce(concat(',"id":', id), ''),
        ',"properties":', coalesce(properties, 'null'),
        ',"geometry":', coalesce({geometry_expr}, 'null'), '}}')"""
    return rf"replace({json_expr}, '\n', ' ')"


def write_features(features_df: DataFrame, path: str) -> None:
    """Write a feature table to a new folder, including each feature's collection ID and index."""
    features_df.selectExpr(
        f"{feature_json_expr(GEOMETRY_JSON_EXPR, *FEATURE_KEY)} AS value"
    ).write.text(path)


def read_written_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table from a folder written by ``write_features``."""
    key_expr = parse_json_value("value", "collection_id bigint, feature_idx int")
    lines_df = spark.read.text(path).selectExpr(
        f"inline(array({key_expr}))", "value AS payload"
    )
    return parse_features(lines_df).drop("payload")


def _build_features(
    df: DataFrame, kind: str, geometry_type: str, coordinates_expr: str, properties: str
) -> DataFrame:
    return df.select(
        "provider",
        *aliased_exprs(
            product=f"concat('{kind}_', scenario)",
            type="'Feature'",
            geometry=f"named_struct('type', '{geometry_type}', 'coordinates', {coordinates_expr})",
            properties=f"struct({properties})",
        ),
    )


def _read_published_features(
    publication: Publication, kind: str, schema: str, scenarios: Sequence[str]
) -> DataFrame:
    return publication.read(product_names(kind, scenarios), schema).selectExpr(
        "provider",
        f"substr(product, {len(kind) + 2}) AS scenario",
        "properties.*",
        "geometry.coordinates",
    )
