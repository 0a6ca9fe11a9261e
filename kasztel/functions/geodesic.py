"""Distances on the WGS84 ellipsoid between any two points, however far apart.

Vincenty's iteration settles in a few steps for all but nearly opposite points.
For those the azimuth at the first point is found by bisection: the farther
it turns from the near pole, the farther the path gets around the axis.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kasztel.functions.geo import WGS84_A, WGS84_F
from kasztel.session import ship_package

WGS84_B = WGS84_A * (1 - WGS84_F)
#: The longest distance between two points, rounded up.
HALF_ROUND_M = 20_003_932.0


def _flattening_term(cos2_alpha: np.ndarray) -> np.ndarray:
    return WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))


def _behind_sphere(sin_alpha, cos2_alpha, sigma, cos_2m):
    """How much less the path turns around the axis than on the auxiliary sphere."""
    c = _flattening_term(cos2_alpha)
    series = sigma + c * np.sin(sigma) * (cos_2m + c * np.cos(sigma) * (2 * cos_2m**2 - 1))
    return (1 - c) * WGS84_F * sin_alpha * series


def _length(cos2_alpha, sigma, cos_2m):
    """Metres of a path that spans the angle ``sigma`` on the auxiliary sphere."""
    u2 = cos2_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    a = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    b = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    sin, cos = np.sin(sigma), np.cos(sigma)
    less = b * sin * (cos_2m + b / 4 * (cos * (2 * cos_2m**2 - 1) - b / 6 * cos_2m * (4 * sin**2 - 3) * (4 * cos_2m**2 - 3)))
    return WGS84_B * a * (sigma - less)


def _iterated(beta1, beta2, turn):
    """Lengths by iteration; NaN where it doesn't settle."""
    s1, c1, s2, c2 = np.sin(beta1), np.cos(beta1), np.sin(beta2), np.cos(beta2)
    around, settled = turn.copy(), np.zeros(len(turn), bool)
    for _ in range(40):
        sin = np.hypot(c2 * np.sin(around), c1 * s2 - s1 * c2 * np.cos(around))
        cos = s1 * s2 + c1 * c2 * np.cos(around)
        sigma = np.arctan2(sin, cos)
        sin_alpha = np.divide(c1 * c2 * np.sin(around), sin, out=np.zeros_like(sin), where=sin > 0)
        cos2_alpha = np.maximum(1 - sin_alpha**2, 0)
        cos_2m = np.divide(2 * s1 * s2, cos2_alpha, out=np.zeros_like(sin), where=cos2_alpha > 1e-15)
        cos_2m = np.where(cos2_alpha > 1e-15, cos - cos_2m, 0)
        following = turn + _behind_sphere(sin_alpha, cos2_alpha, sigma, cos_2m)
        settled = np.abs(following - around) < 1e-13
        around = following
        if settled.all():
            break
    return np.where(settled & (np.abs(around) <= np.pi), _length(cos2_alpha, sigma, cos_2m), np.nan)


def _bisected(beta1, beta2, turn):
    """Lengths by bisection of the azimuth at the first point."""
    # The first point is the one nearer to a pole, and that pole the southern one.
    swap = np.abs(beta1) < np.abs(beta2)
    beta1, beta2 = np.where(swap, beta2, beta1), np.where(swap, beta1, beta2)
    south = np.where(beta1 > 0, -1.0, 1.0)
    beta1, beta2 = np.minimum(beta1 * south, -1e-15), beta2 * south
    s1, c1, s2, c2 = np.sin(beta1), np.cos(beta1), np.sin(beta2), np.cos(beta2)
    low, high = np.zeros_like(turn), np.full_like(turn, np.pi)
    for _ in range(60):
        azimuth = (low + high) / 2
        sin_alpha = np.sin(azimuth) * c1
        cos2_alpha = 1 - sin_alpha**2
        ahead = np.sqrt(np.maximum((np.cos(azimuth) * c1) ** 2 + (s1 - s2) * (s1 + s2), 0))
        sigma1, sigma2 = np.arctan2(s1, np.cos(azimuth) * c1), np.arctan2(s2, ahead)
        around = np.arctan2(sin_alpha * np.sin(sigma2), np.cos(sigma2)) - np.arctan2(sin_alpha * np.sin(sigma1), np.cos(sigma1))
        cos_2m = np.cos(sigma1 + sigma2)
        far = around - _behind_sphere(sin_alpha, cos2_alpha, sigma2 - sigma1, cos_2m) > turn
        low, high = np.where(far, low, azimuth), np.where(far, azimuth, high)
    return _length(cos2_alpha, sigma2 - sigma1, cos_2m)


def geodesics(lon1: np.ndarray, lat1: np.ndarray, lon2: np.ndarray, lat2: np.ndarray) -> np.ndarray:
    """Metres between points given in degrees; NaN where a coordinate is NaN."""
    out = np.full(len(lon1), np.nan)
    known = ~np.isnan(lon1 + lat1 + lon2 + lat2)
    turn = np.abs((lon2[known] - lon1[known] + 180) % 360 - 180)
    turn = np.where(np.abs(lon2[known] - lon1[known]) <= 180, np.abs(lon2[known] - lon1[known]), turn)
    # A billionth of a degree from the pole, where longitudes still differ.
    beta1, beta2 = (np.arctan((1 - WGS84_F) * np.tan(np.radians(np.clip(lat[known], -90 + 1e-9, 90 - 1e-9)))) for lat in (lat1, lat2))
    found = _iterated(beta1, beta2, np.radians(turn))
    rest = np.isnan(found)
    if rest.any():
        found[rest] = _bisected(beta1[rest], beta2[rest], np.radians(turn[rest]))
    out[known] = found
    return out


def _geodesics(lon1: pa.Array, lat1: pa.Array, lon2: pa.Array, lat2: pa.Array) -> pa.Array:
    columns = [c.to_numpy(zero_copy_only=False).astype(np.float64) for c in (lon1, lat1, lon2, lat2)]
    found = geodesics(*columns)
    return pa.array(found, mask=np.isnan(found))


_geodesic_udf = F.arrow_udf(_geodesics, T.DoubleType())


def geodesic_distance(lon1, lat1, lon2, lat2) -> Column:
    """Metres between two points at any distance, exact to well under a millimetre;
    null when a coordinate is. Up to 10 km ``geo.spheroid_distance`` gives the same
    without leaving generated code."""
    ship_package()
    return _geodesic_udf(*(c if isinstance(c, Column) else F.col(c) for c in (lon1, lat1, lon2, lat2)))
