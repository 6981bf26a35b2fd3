"""Tests for GeoJSON file conversion. All layers, valid and invalid, are synthetic."""

from __future__ import annotations

import json

from tailwater.plans.ingest import reproject_collections
from tailwater.plans.layers import convert_layers, describe_layers, quarantine
from tailwater.queries import ingest
from tests.building import assert_rows, rows_of, table

GRID = [530000, 180000]
DEGREES = [-0.128354, 51.503991]


def shape(geometry_type: str, coordinates) -> dict:
    return {"type": geometry_type, "coordinates": coordinates}


def build_geometry_collection(*geometries) -> dict:
    return {"type": "GeometryCollection", "geometries": list(geometries)}


def build_valid_geometries(position: list) -> list:
    point = shape("Point", position)
    line = shape("LineString", [position] * 2)
    nested = build_geometry_collection(
        build_geometry_collection(),
        line,
        build_geometry_collection(point, build_geometry_collection(line)),
        point,
    )
    return [point, None, shape("Polygon", []), build_geometry_collection(), nested]


def document(geometries: list) -> dict:
    properties = {"name": 'The\n"Mill" 💧', "tags": [1, None, {"z": [1.5, 2]}]}
    features = [
        {"type": "Feature", "id": n, "properties": properties, "geometry": geometry}
        for n, geometry in enumerate(geometries)
    ]
    return {"type": "FeatureCollection", "features": features}


def test_conversion_preserves_paths_and_features_and_quarantines_invalid_input(
    spark, tmp_path
):
    invalid_geometries = [
        shape("Circle", GRID),
        shape("Point", [GRID]),
        shape("Point", [1]),
    ]
    invalid_geometries += [
        build_geometry_collection(shape("Point", GRID), None),
        build_geometry_collection(build_geometry_collection(invalid_geometries[2])),
    ]
    mixed_path = "a b/100% +mixed.geojson"
    output_dir = tmp_path / "out put"
    input_files = {
        mixed_path: json.dumps(
            document(build_valid_geometries([*GRID, 7]) + invalid_geometries), indent=1
        ),
        "none.geojson": json.dumps(document([])),
        "long.geojson": json.dumps(document([None] * 5000)),
        "cut.geojson": json.dumps(document([None]))[:-1],
        "blank.geojson": "",
    }
    for name, text in input_files.items():
        (tmp_path / "in put" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in put" / name).write_text(text)

    convert_layers(spark, f"{tmp_path}/in put", str(output_dir))

    def read_geojson(path) -> dict:
        return json.loads(
            path.read_bytes(), parse_float=lambda text: round(float(text), 6)
        )

    assert {
        str(path.relative_to(output_dir)): read_geojson(path)
        for path in output_dir.rglob("*.geojson")
    } == {
        mixed_path: document(build_valid_geometries(DEGREES) + [None] * 5),
        "none.geojson": document([]),
        "long.geojson": document([None] * 5000),
    }
    assert rows_of(
        quarantine(spark, str(output_dir)).read(), "path", "feature_idx"
    ) == [
        *((mixed_path, feature_idx) for feature_idx in range(5, 10)),
        ("blank.geojson", None),
        ("cut.geojson", None),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    summary_df = describe_layers(session, str(output_dir))
    assert summary_df.where("feature_id = feature_idx").count() == 5010
    assert_rows(
        summary_df.where("n_positions > 0").selectExpr(
            "n_positions", "round(first_lon, 6)"
        ),
        (1, DEGREES[0]),
        (6, DEGREES[0]),
    )


def test_large_collection_preserves_feature_order_across_part_files(spark, tmp_path):
    collections_df = table(
        spark, "geo_collections", [(1, "a", json.dumps(document([None] * 5000)))]
    )
    reproject_collections(collections_df, str(tmp_path))
    part_files = sorted(tmp_path.glob("features/part-*"))
    lines = [line for path in part_files for line in path.read_bytes().splitlines()]
    assert len(part_files) > 1 and [json.loads(line)["id"] for line in lines] == list(
        range(5000)
    )


def test_converted_files_match_stored_layer_features(spark, medium_tables):
    stored_df = ingest.unnest_features(spark, medium_tables)
    converted_df = ingest.convert_layer_files(spark, medium_tables).selectExpr(
        "*", r"bigint(regexp_extract(path, r'/(\d+)\.')) AS collection_id"
    )
    n_positions_expr = "IF(geometry_type = 'GeometryCollection', 0, n_positions)"
    columns = ("collection_id", "feature_idx", "feature_id", "name", n_positions_expr)
    assert rows_of(converted_df, *columns) == rows_of(stored_df, *columns)
