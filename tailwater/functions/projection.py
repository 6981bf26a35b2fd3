"""Reproject British National Grid (EPSG:27700) to WGS84 longitude and latitude (EPSG:4326).

Follows the Ordnance Survey's "A Guide to Coordinate Systems in Great Britain": invert the
transverse Mercator projection, shift the datum (EPSG:1314) at height 0, and convert to geodetic
coordinates with Bowring's formula. The transform is defined once, as stages that each map a struct
``p`` to the next. Inlining the stages into one expression would make it grow exponentially.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The Airy 1830 ellipsoid and the National Grid's scale factor and true origin.
AIRY_A, AIRY_B = 6377563.396, 6356256.909
SCALE_FACTOR = 0.9996012717
ORIGIN_LAT = math.radians(49)
ORIGIN_LON = math.radians(-2)
ORIGIN_X, ORIGIN_Y = 400_000, -100_000
# The extent of the grid, in metres.
MAX_X, MAX_Y = 700_000, 1_300_000
# EPSG:1314 Helmert parameters (position vector convention): metres, arc-seconds and ppm.
HELMERT_TRANSLATION_M = (446.448, -125.157, 542.060)
HELMERT_ROTATION_ARCSEC = (0.150, 0.247, 0.842)
HELMERT_SCALE_PPM = -20.489
# The WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_FLATTENING = 1 / 298.257223563

# Each iteration improves the precision of the footpoint latitude by more than two digits.
FOOTPOINT_ITERATIONS = 4

Stage = dict[str, str]


def _unproject() -> list[Stage]:
    """Build stages converting grid ``x``, ``y`` (metres) to Airy ``lat``, ``lon`` (radians)."""
    n = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
    e2 = 1 - (AIRY_B / AIRY_A) ** 2
    radius = f"{AIRY_A * SCALE_FACTOR}D"
    # The meridian arc is arc_m * (lat - sine series). It equals the northing at the footpoint.
    linear_coeff = 1 + n + 1.25 * n**2 + 1.25 * n**3
    arc_m = AIRY_B * SCALE_FACTOR * linear_coeff
    sine_coeffs = {
        2: (1.5 * n + 1.5 * n**2 + 21 / 16 * n**3) / linear_coeff,
        4: -15 / 16 * (n**2 + n**3) / linear_coeff,
        6: 35 / 48 * n**3 / linear_coeff,
    }
    origin_arc = ORIGIN_LAT - sum(
        coeff * math.sin(k * ORIGIN_LAT) for k, coeff in sine_coeffs.items()
    )
    initial_guess = dict.fromkeys(
        ("arc", "lat"), f"{origin_arc}D + (p.y - ({ORIGIN_Y})) / {arc_m}D"
    )
    initial_guess["east"] = f"p.x - {ORIGIN_X}"
    refinement = {
        "arc": "p.arc",
        "lat": " + ".join(
            [
                "p.arc",
                *(f"{coeff}D * sin({k} * p.lat)" for k, coeff in sine_coeffs.items()),
            ]
        ),
        "east": "p.east",
    }
    curvature = {
        "lat": "p.lat",
        "t2": "pow(tan(p.lat), 2)",
        "ratio": f"(1 - {e2}D * pow(sin(p.lat), 2)) / {1 - e2}D",
        "u": f"p.east * sqrt(1 - {e2}D * pow(sin(p.lat), 2)) / {radius}",
    }
    series = {
        "lat": """p.lat - tan(p.lat) * p.ratio * (
            pow(p.u, 2) / 2
            - pow(p.u, 4) / 24 * (5 + 3 * p.t2 + (p.ratio - 1) * (1 - 9 * p.t2))
            + pow(p.u, 6) / 720 * (61 + p.t2 * (90 + 45 * p.t2)))""",
        "lon": f"""{ORIGIN_LON}D + sec(p.lat) * (
            p.u
            - pow(p.u, 3) / 6 * (p.ratio + 2 * p.t2)
            + pow(p.u, 5) / 120 * (5 + p.t2 * (28 + 24 * p.t2))
            - pow(p.u, 7) / 5040 * (61 + p.t2 * (662 + p.t2 * (1320 + 720 * p.t2))))""",
    }
    return [initial_guess, *[refinement] * FOOTPOINT_ITERATIONS, curvature, series]


def _shift_datum() -> list[Stage]:
    """Build stages converting Airy geodetic coordinates to Cartesian WGS84 ``x``, ``y``, ``z``."""
    e2 = 1 - (AIRY_B / AIRY_A) ** 2
    rx, ry, rz = (f"{math.radians(angle / 3600)}D" for angle in HELMERT_ROTATION_ARCSEC)
    tx, ty, tz = (f"{metres}D" for metres in HELMERT_TRANSLATION_M)
    scale = f"{1 + HELMERT_SCALE_PPM / 1e6}D"
    return [
        {
            "lat": "p.lat",
            "lon": "p.lon",
            "nu": f"{AIRY_A}D / sqrt(1 - {e2}D * pow(sin(p.lat), 2))",
        },
        {
            "x": "p.nu * cos(p.lat) * cos(p.lon)",
            "y": "p.nu * cos(p.lat) * sin(p.lon)",
            "z": f"p.nu * {1 - e2}D * sin(p.lat)",
        },
        {
            "x": f"{tx} + {scale} * (p.x - {rz} * p.y + {ry} * p.z)",
            "y": f"{ty} + {scale} * (p.y + {rz} * p.x - {rx} * p.z)",
            "z": f"{tz} + {scale} * (p.z - {ry} * p.x + {rx} * p.y)",
        },
    ]


def _to_degrees() -> list[Stage]:
    """Build stages converting Cartesian WGS84 to ``lon``, ``lat`` in degrees."""
    a, b = WGS84_A, WGS84_A * (1 - WGS84_FLATTENING)
    return [
        {"lon": "atan2(p.y, p.x)", "z": "p.z", "r": "sqrt(p.x * p.x + p.y * p.y)"},
        {
            "lon": "p.lon",
            "z": "p.z",
            "r": "p.r",
            "beta": f"atan2(p.z * {a}D, p.r * {b}D)",
        },
        {
            "lon": "degrees(p.lon)",
            "lat": f"""degrees(atan2(p.z + {(a * a - b * b) / b}D * pow(sin(p.beta), 3),
                                     p.r - {(a * a - b * b) / a}D * pow(cos(p.beta), 3)))""",
        },
    ]


def _as_struct(stage: Stage) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in stage.items())
        + ")"
    )


STAGES = [*_unproject(), *_shift_datum(), *_to_degrees()]


def with_lon_lat(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``lon`` and ``lat`` from two grid coordinate columns. All expressions support codegen."""
    staged_df = df.withColumns({"_p_x": F.expr(x), "_p_y": F.expr(y)})
    for stage in STAGES:
        staged_df = staged_df.withColumns(
            {
                f"_p_{name}": F.expr(sql.replace("p.", "_p_"))
                for name, sql in stage.items()
            }
        )
    return staged_df.selectExpr(*df.columns, "_p_lon AS lon", "_p_lat AS lat")


def reproject_positions(positions: str) -> str:
    """Reproject an array of [x, y] positions to [lon, lat] element-wise, without a shuffle."""
    sql = f"transform({positions}, p -> named_struct('x', p[0], 'y', p[1]))"
    for stage in STAGES:
        sql = f"transform({sql}, p -> {_as_struct(stage)})"
    return f"transform({sql}, p -> array(p.lon, p.lat))"
