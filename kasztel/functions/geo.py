"""Geometry as native Column expressions.

Points are two double columns, longitude and latitude in degrees (WGS84).
Distance and grid cells are built from ``pyspark.sql.functions`` so they stay
inside whole-stage code generation; WKB conversion runs in Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasztel.session import ship_package

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1.0 / 298.257223563
WGS84_E2 = WGS84_F * (2.0 - WGS84_F)

# What grid cells are sized by: the shortest degree of a meridian (at the
# equator) and the smallest radius of curvature.
METRES_PER_DEGREE_LAT_MIN = 110574.0

SMALLEST_CURVATURE_M = WGS84_A * (1.0 - WGS84_E2)

# The closed form below is exact to well under a millimetre up to 10 km.
MAX_RADIUS_M = 10000.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


# Degrees to radians, and Taylor coefficients of sine (x, x^3, ..., x^21) and
# cosine (1, x^2, ..., x^20) for Horner evaluation. Distances use only
# addition, subtraction, multiplication, division and square root, which are
# exactly rounded everywhere, so every engine computes the same bits.
DEG_TO_RAD = 0.017453292519943295
_SIN_COEFFS = [(-1.0) ** k / math.factorial(2 * k + 1) for k in range(11)]
_COS_COEFFS = [(-1.0) ** k / math.factorial(2 * k) for k in range(11)]
WGS84_A_1_E2 = WGS84_A * (1.0 - WGS84_E2)


def _horner(x2, coeffs, mul, lit):
    acc = lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        acc = lit(c) + mul(x2, acc)
    return acc


def _distance(lon1, lat1, lon2, lat2, lit, sqrt):
    """The ellipsoid distance as a fixed sequence of exact operations; works
    on Spark Columns and on Python floats alike."""
    def mul(a, b):
        return a * b

    k = lit(DEG_TO_RAD)
    phi = ((lat1 + lat2) / lit(2.0)) * k
    x2 = phi * phi
    s = phi * _horner(x2, _SIN_COEFFS, mul, lit)
    c = _horner(x2, _COS_COEFFS, mul, lit)
    w = lit(1.0) - lit(WGS84_E2) * (s * s)
    sw = sqrt(w)
    m = lit(WGS84_A_1_E2) / (w * sw)
    n = lit(WGS84_A) / sw
    dy = m * ((lat2 - lat1) * k)
    dx = (n * c) * ((lon2 - lon1) * k)
    return sqrt(dy * dy + dx * dx)


def spheroid_distance(lon1, lat1, lon2, lat2) -> Column:
    """Distance in metres between two points on the WGS84 ellipsoid.

    Uses the meridian (M) and prime-vertical (N) radii of curvature at the
    mean latitude. For separations up to a few kilometres this agrees with
    Vincenty's inverse solution to within micrometres, far inside the
    millimetre the jobs need, and it is a handful of arithmetic expressions
    that stay in generated code. Points on both sides of the date line are neighbours.
    """
    turn = _c(lon2) - _c(lon1)
    lon2 = F.when(turn > 180, _c(lon2) - 360).when(turn < -180, _c(lon2) + 360).otherwise(_c(lon2))
    return _distance(_c(lon1), _c(lat1), _c(lon2), _c(lat2), lambda v: F.lit(float(v)), F.sqrt)


def _distances(lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array) -> pa.Array:
    x1, y1, x2, y2 = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (lon1, lat1, lon2, lat2))
    turn = x2 - x1
    x2 = np.where(turn > 180, x2 - 360, np.where(turn < -180, x2 + 360, x2))
    found = _distance(x1, y1, x2, y2, float, np.sqrt)
    return pa.array(found, mask=np.isnan(found))


_distance_udf = F.arrow_udf(_distances, T.DoubleType()).asNondeterministic()


def filtered_distance(lon1, lat1, lon2, lat2) -> Column:
    """:func:`spheroid_distance`, bit for bit, for rows that are then filtered by it.

    Spark copies a filtered expression into the filter and there computes each part
    anew wherever it is used, some thousand times for a distance. This one is
    marked non-deterministic, so it stays where it is and is computed once.
    """
    ship_package()
    return _distance_udf(_c(lon1), _c(lat1), _c(lon2), _c(lat2))


def spheroid_distance_py(lon1: float, lat1: float, lon2: float, lat2: float) -> float:
    """The same computation in plain Python, bit for bit."""
    return _distance(lon1, lat1, lon2, lat2, float, math.sqrt)


def distance_sql(x1: str, y1: str, x2: str, y2: str) -> str:
    """The same computation as SQL text (every constant a typed double)."""
    def lit(v):
        return f"CAST('{float(v)!r}' AS DOUBLE)"

    class _E:
        def __init__(self, t):
            self.t = t

        def _o(self, other, op, rev=False):
            o = other.t if isinstance(other, _E) else other
            return _E(f"({o} {op} {self.t})" if rev else f"({self.t} {op} {o})")

        def __add__(self, o):
            return self._o(o, "+")

        def __sub__(self, o):
            return self._o(o, "-")

        def __mul__(self, o):
            return self._o(o, "*")

        def __truediv__(self, o):
            return self._o(o, "/")

    out = _distance(_E(f"({x1})"), _E(f"({y1})"), _E(f"({x2})"), _E(f"({y2})"),
                    lambda v: _E(lit(v)), lambda e: _E(f"sqrt({e.t})"))
    return out.t


def cell_height(radius_m: float) -> float:
    """Cell height in degrees: points within the radius lie in neighbouring rows."""
    if not radius_m > 0:
        raise ValueError(f"radius must be positive, got {radius_m}")
    return 1.01 * radius_m / METRES_PER_DEGREE_LAT_MIN


def cell_widths(radius_m: float) -> list[float]:
    """Cell widths in degrees for latitudes up to 1, 2, ... 90 degrees: points
    within the radius lie in neighbouring columns. At a pole all share one cell."""
    half = math.sin(min(radius_m / (2 * SMALLEST_CURVATURE_M), math.pi / 2))
    turns = [min(half / math.cos(math.radians(d)), 1.0) for d in range(1, 90)]
    return [min(1.01 * 2 * math.degrees(math.asin(t)), 360.0) if t < 1 else 360.0 for t in turns] + [360.0]


def cell_index(value, size: float) -> Column:
    return F.floor(_c(value) / F.lit(size)).cast("long")


def make_point(lon, lat) -> Column:
    """A point struct, null when either coordinate is null."""
    lon, lat = _c(lon), _c(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


# --- WKB -------------------------------------------------------------------
#
# WKB decoding and encoding run in Arrow batches: the binary column's value
# buffer is read with numpy in one step per batch, which measured about ten
# times faster than decoding through hex strings in SQL expressions. Only the
# 21-byte geometry crosses to Python, and filters placed before the decode
# still reach the Parquet scan.

POINT_TYPE = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


def _decode_points(g: pa.Array) -> pa.Array:
    """(lon, lat) structs from WKB points; anything but a 2D point gives null."""
    g = g.cast(pa.binary()) if g.type != pa.binary() else g
    n = len(g)
    lon = np.zeros(n)
    lat = np.zeros(n)
    if n:
        offs = np.frombuffer(g.buffers()[1], dtype=np.int32, count=n + 1, offset=g.offset * 4)
        buf = g.buffers()[2]
        data = np.frombuffer(buf, dtype=np.uint8) if buf is not None else np.zeros(0, np.uint8)
        start = offs[:-1]
        ok = (np.diff(offs) == 21)
        valid = np.asarray(g.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
        ok &= valid
        if ok.any():
            rec = data[start[ok][:, None] + np.arange(21)]
            little = rec[:, 0] == 1
            kind = np.where(little, rec[:, 1], rec[:, 4])
            rest = np.where(little[:, None], rec[:, 2:5], rec[:, 1:4])
            is_point = (kind == 1) & (rest == 0).all(axis=1)
            xb = rec[:, 5:13].copy()
            yb = rec[:, 13:21].copy()
            xb[~little] = xb[~little][:, ::-1]
            yb[~little] = yb[~little][:, ::-1]
            lon[ok] = xb.view("<f8").ravel()
            lat[ok] = yb.view("<f8").ravel()
            okidx = np.flatnonzero(ok)
            ok[okidx[~is_point]] = False
        mask = ~ok
    else:
        mask = np.zeros(0, dtype=bool)
    return pa.StructArray.from_arrays(
        [pa.array(lon, mask=mask), pa.array(lat, mask=mask)], names=["lon", "lat"], mask=pa.array(mask)
    )


# Marked non-deterministic so the optimizer evaluates it once per row: left
# deterministic, filters inferred on its outputs (join keys, null checks) are
# pushed below the projection and the decode runs a second time. Filters on
# raw columns are applied before decoding and still reach the scan.
_decode_udf = F.arrow_udf(_decode_points, POINT_TYPE).asNondeterministic()


def wkb_point_struct(wkb) -> Column:
    """``struct<lon, lat>`` of a WKB point (either byte order); null otherwise."""
    ship_package()
    return _decode_udf(_c(wkb))


def wkb_point_coords(wkb) -> tuple[Column, Column]:
    """(lon, lat) of a WKB point as two columns (decoded once per row)."""
    p = wkb_point_struct(wkb)
    return p.getField("lon"), p.getField("lat")


def _encode_points(lon: pa.Array, lat: pa.Array) -> pa.Array:
    """21-byte little-endian WKB points; null when either coordinate is null."""
    n = len(lon)
    x = np.asarray(lon.fill_null(0.0).to_numpy(zero_copy_only=False), dtype="<f8")
    y = np.asarray(lat.fill_null(0.0).to_numpy(zero_copy_only=False), dtype="<f8")
    rec = np.zeros((n, 21), dtype=np.uint8)
    rec[:, 0] = 1
    rec[:, 1] = 1
    rec[:, 5:13] = x.view(np.uint8).reshape(n, 8)
    rec[:, 13:21] = y.view(np.uint8).reshape(n, 8)
    offsets = np.arange(0, 21 * (n + 1), 21, dtype=np.int32)
    valid = np.logical_and(
        np.asarray(lon.is_valid().to_numpy(zero_copy_only=False), dtype=bool),
        np.asarray(lat.is_valid().to_numpy(zero_copy_only=False), dtype=bool),
    )
    mask = pa.array(~valid)
    arr = pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(rec.tobytes())])
    return pc.if_else(mask, pa.scalar(None, pa.binary()), arr)


_encode_udf = F.arrow_udf(_encode_points, T.BinaryType())


def wkb_point(lon, lat) -> Column:
    """21-byte little-endian WKB point from two double columns."""
    ship_package()
    return _encode_udf(_c(lon), _c(lat))
