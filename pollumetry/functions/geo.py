"""Great-circle distance by way of points on the unit sphere."""

from __future__ import annotations

import math

import numpy as np

EARTH_RADIUS_KM = 6371.0


def chord(distance_km: float) -> float:
    """Straight distance, on the unit sphere, of two points ``distance_km`` apart along a great circle."""
    return 2.0 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2.0)


def unit_vector(latitude: np.ndarray, longitude: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Points given in degrees as x, y and z on the unit sphere.

    Their straight distance has no trouble near the poles or at +-180 degrees.
    """
    phi, lmb = np.radians(latitude), np.radians(longitude)
    return np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)
