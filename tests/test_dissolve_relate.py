"""Tiled dissolve against one untiled union, and grid relate joins against all pairs."""

import numpy as np
import pytest
from tessera.functions import wkb as W
from tessera.session import spread_rows


def _centers(seed=11, n=120):
    rng = np.random.default_rng(seed)
    xy = np.vstack([rng.uniform(0, 3000, size=(n, 2)), rng.normal(1500, 60, size=(n, 2))])  # a dense core
    return [(i, float(x), float(y)) for i, (x, y) in enumerate(xy)]


def _meet(a, b, d):
    """Whether discs around two points share one, by the sides of the 32-gon of radius 2d."""
    middle = 2 * np.pi * (np.arange(32) + 0.5) / 32
    return ((b[0] - a[0]) * np.cos(middle) + (b[1] - a[1]) * np.sin(middle)).max() <= 2 * d * np.cos(np.pi / 32)


def _squares(spark, name, n):
    """``n`` unit squares in a row, each apart from the next."""
    corners = np.array([(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], dtype=float)
    rows = [(i, bytearray(W.polygon_wkb([corners + (2 * i, 0)]))) for i in range(n)]
    return spark.createDataFrame(rows, f"{name} long, geom_{name} binary")


def test_more_rows_make_more_tasks(spark):
    few, many = (spread_rows(spark.range(10), rows, 100).rdd.getNumPartitions() for rows in (10, 5_001))
    assert few < many == 51
