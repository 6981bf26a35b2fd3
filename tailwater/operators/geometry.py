"""Geometry transformations for the feature tables returned by ``sources.geojson``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.payloads import parse_json_value
from tailwater.functions.projection import reproject_positions
from tailwater.schemas import FEATURE_KEY
from tailwater.session import materialize_and_count
from tailwater.sources.geojson import WRAP_DEPTH_EXPR, parse_geometries

GEOMETRY_JSON_EXPR = (
    """concat('{"type":"', geometry_type, '","coordinates":', coordinates, '}')"""
)
COLLECTION_OPENS = '{"type":"GeometryCollection","geometries":['
COLLECTION_CLOSES = "]}"


def reproject_geometry(df: DataFrame, column: str) -> DataFrame:
    """Replace the [x, y] positions in ``column``, nested to any depth, with [lon, lat]."""
    depth, data_type = 0, df.schema[column].dataType
    while isinstance(data_type, ArrayType):
        depth = depth + 1
        data_type = data_type.elementType
    if not depth:
        raise TypeError(f"column {column} does not hold coordinates")
    return df.withColumn(column, F.expr(_reproject_coordinates(column, depth)))


def _reproject_coordinates(coordinates: str, depth: int) -> str:
    if depth == 1:
        reprojected = reproject_positions(f"array({coordinates})")
        return f"IF({coordinates} IS NULL, NULL, {reprojected}[0])"
    if depth == 2:
        return reproject_positions(coordinates)
    lambda_var = f"level{depth - 1}"
    return f"transform({coordinates}, {lambda_var} -> {_reproject_coordinates(lambda_var, depth - 1)})"


def reproject_features(features: DataFrame) -> DataFrame:
    """Reproject valid geometries to WGS84, preserving row order and all other values."""
    unwrapped = f"substr(wrapped, {WRAP_DEPTH_EXPR} + 1, length(wrapped) - 2 * {WRAP_DEPTH_EXPR})"
    return (
        reproject_geometry(features, "parts")
        .selectExpr("*", "to_json(parts) AS wrapped")
        .withColumn("coordinates", F.expr(f"coalesce({unwrapped}, coordinates)"))
        .drop("wrapped")
    )


def reproject_geometry_texts(features: DataFrame, key_cols: list[str]) -> DataFrame:
    """Reproject the ``geometry`` JSON to WGS84, including arbitrarily nested GeometryCollections.

    The result is null if the geometry or any member has a ``fault``. Collections are exploded one
    level at a time into JSON fragments, then reassembled by sorting on ``trail``, the path of
    member indices.
    """
    other_cols = [name for name in features.columns if name != "geometry"]
    top_level, n_nested = _convert_level(features.selectExpr("*", "array(0) AS trail"))
    reprojected = top_level.where("members IS NULL").select(
        *other_cols, "text", "fault"
    )
    if n_nested:
        level = collections = top_level.where("members IS NOT NULL")
        fragments = level.select(*key_cols, "trail", "text", "fault")
        while n_nested:
            closing_fragments = level.where("members IS NOT NULL").selectExpr(
                *key_cols,
                "array_append(trail, size(members))",
                f"'{COLLECTION_CLOSES}'",
                "NULL",
            )
            members = level.selectExpr(
                *key_cols, "trail", "posexplode(members) AS (number, member)"
            )
            level, n_nested = _convert_level(
                members.select(
                    *key_cols,
                    *aliased_exprs(
                        trail="array_append(trail, number)",
                        geometry="nvl(member, '{}')",
                    ),
                )
            )
            fragments = fragments.union(closing_fragments).union(
                level.select(fragments.columns)
            )
        reassembled = fragments.groupBy(*key_cols).agg(
            *aliased_exprs(
                text="array_join(sort_array(collect_list(struct(trail, text))).text, '')",
                fault="min(fault)",
            )
        )
        reprojected = reprojected.unionByName(
            collections.select(*other_cols).join(reassembled, key_cols)
        )
    return reprojected.selectExpr(
        *other_cols, "IF(fault IS NULL, text, NULL) AS geometry", "fault"
    )


def _convert_level(df: DataFrame) -> tuple[DataFrame, int]:
    """Convert one nesting level and return its rows and the number of collections.

    Simple geometries get their reprojected JSON in ``text``. Collections get their opening JSON
    fragment in ``text`` and their child geometries in ``members``.
    """
    members_expr = parse_json_value("members", "array<string>")
    is_collection = "geometry_type = 'GeometryCollection' AND startswith(members, '[')"
    fragment_expr = f"IF(members IS NULL, {GEOMETRY_JSON_EXPR}, '{COLLECTION_OPENS}')"
    reprojected = (
        reproject_features(parse_geometries(df))
        .withColumn("members", F.expr(f"IF({is_collection}, {members_expr}, NULL)"))
        .selectExpr(
            *(name for name in df.columns if name != "geometry"),
            "members",
            f"concat(IF(element_at(trail, -1) > 0, ',', ''), {fragment_expr}) AS text",
            "IF(members IS NULL, fault, NULL) AS fault",
        )
    )
    return materialize_and_count(reprojected, "members IS NOT NULL")


def positions(features: DataFrame) -> DataFrame:
    """Return one row per ``position``, with its coordinate array indices as ``position_path``."""
    path = f"array_join(slice(array(string(i), string(j), string(k)), {WRAP_DEPTH_EXPR} + 1, 3), '.')"
    feature_cols = [*FEATURE_KEY, "geometry_type"]
    return (
        features.selectExpr(*feature_cols, "posexplode(parts) AS (i, polygon)")
        .selectExpr(*feature_cols, "i", "posexplode(polygon) AS (j, line)")
        .selectExpr(*feature_cols, "i", "j", "posexplode(line) AS (k, position)")
        .selectExpr(*feature_cols, f"{path} AS position_path", "position")
    )


def describe_features(features: DataFrame) -> DataFrame:
    """Return each feature's ID, name, geometry type, position count and bounding box."""
    bounds = {
        f"{bound}_{axis}": f"array_{bound}(transform(points, p -> p[{index}]))"
        for bound in ("min", "max")
        for index, axis in enumerate("xy")
    }
    return features.selectExpr("*", "flatten(flatten(parts)) AS points").select(
        *FEATURE_KEY,
        *aliased_exprs(
            feature_id=parse_json_value("concat('[', id, ']')", "array<string>")
            + "[0]",
            name=parse_json_value("properties", "name string") + ".name",
            geometry_type="geometry_type",
            n_positions="bigint(coalesce(array_size(points), 0))",
            **bounds,
        ),
    )
