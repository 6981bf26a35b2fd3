from __future__ import annotations

import json

import numpy as np
import pytest

from tailwater.functions.projection import with_lon_lat
from tailwater.operators.geometry import reproject_geometry
from tailwater.plans.ingest import reproject_collections
from tailwater.sources.tables import create_local_df
from tests.building import rows_of, table

# Grid positions and their WGS84 longitude and latitude, from Caister to the grid's true origin.
CONTROL_POINTS = {
    (651409.903, 313177.270): (1.71605199, 52.65797860),
    (530000, 180000): (-0.12835394, 51.50399083),
    (135000, 25000): (-5.70440707, 50.06593589),
    (400000, -100000): (-2.00130747, 49.00077078),
}


def test_reprojects_control_points_as_columns_and_arrays(spark):
    points_df = create_local_df(
        spark, [*CONTROL_POINTS, (None, 5)], "x double, y double"
    )
    reprojected_df = reproject_geometry(
        with_lon_lat(points_df).selectExpr("*", "array(x, y) AS p"), "p"
    )
    null_row, *valid_rows = rows_of(reprojected_df)
    assert null_row == (None, 5, None, None, [None, None])
    for x, y, lon, lat, position in valid_rows:
        assert (lon, lat) == pytest.approx(CONTROL_POINTS[x, y], abs=1e-8)
        assert position == [lon, lat]


def test_rejects_non_coordinate_column(spark):
    with pytest.raises(TypeError, match="coordinates"):
        reproject_geometry(spark.range(1), "id")


def build_coordinates_by_type(a, b, c, d) -> dict:
    return {
        "Point": a,
        "MultiPoint": [a, a],
        "LineString": [a, b, c],
        "MultiLineString": [[a, b], [c, d]],
        "Polygon": [[a, b, c, a], [b, c, d, b]],
        "MultiPolygon": [[[a, b, c, a]], [[b, c, d, b]]],
    }


def test_reprojection_preserves_order_nesting_ids_and_properties(spark, tmp_path):
    properties = {
        "z": {"tags": ["a", None], "score": 1.25},
        "name": 'The "Mill" 💧',
        "n": "7",
    }
    geometries = [
        *(
            {"type": name, "coordinates": value}
            for name, value in build_coordinates_by_type(*CONTROL_POINTS).items()
        ),
        None,
        {"type": "MultiLineString", "coordinates": []},
        {"type": "GeometryCollection", "geometries": []},
        {"type": "LineString", "coordinates": [[1, 2], ["3", 4]]},
    ]
    features = [
        {
            "type": "Feature",
            "id": [n, str(n)][n % 2],
            "properties": properties,
            "geometry": geometry,
        }
        for n, geometry in enumerate(geometries)
    ]
    text = json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    # The second document is intentionally truncated.
    collections_df = table(
        spark, "geo_collections", [(1, "a", text), (2, "a", text[:-3])]
    )

    reproject_collections(collections_df, f"{tmp_path}/out")

    files = sorted((tmp_path / "out" / "features").glob("part-*"))
    written = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert [feature["id"] for feature in written] == [0, "1", 2, "3", 4, "5", 6, "7"]
    assert all(
        list(f["properties"].items()) == list(properties.items()) for f in written
    )
    for feature, (name, expected_coords) in zip(
        written, build_coordinates_by_type(*CONTROL_POINTS.values()).items()
    ):
        assert feature["geometry"]["type"] == name
        np.testing.assert_allclose(
            feature["geometry"]["coordinates"], expected_coords, atol=1e-8, strict=True
        )
    assert [feature["geometry"] for feature in written[6:]] == geometries[6:8]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/quarantine"), "feature_idx", "reason"
    ) == [
        (None, "unreadable_document"),
        (8, "unsupported_geometry"),
        (9, "malformed_coordinates"),
    ]
