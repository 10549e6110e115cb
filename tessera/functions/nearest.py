"""The nearest of many centroids, searched by boxes.

The centroids are halved along their widest axis until each box holds few of
them.  A point is compared with the centroids of its closest box, and then only
with those of boxes that are no further away than the best one found.  The
boxes travel to the tasks as data, so every round of a loop has the same plan,
however many centroids there are."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The search runs in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Points that are compared with all boxes at once.
POINTS_AT_ONCE = 4096


class CentroidBoxes:
    """Boxes over ``centroids``, a list of (cid, coordinates)."""

    def __init__(self, centroids: Sequence[tuple[int, Sequence[float]]]):
        ordered = sorted(centroids, key=lambda c: c[0])
        self.cids = np.array([cid for cid, _ in ordered], np.int64)
        self.at = np.array([pos for _, pos in ordered], np.float64)
        most, self.boxes, waiting = max(8, int(len(ordered) ** 0.5)), [], [np.arange(len(ordered))]
        while waiting:
            members = waiting.pop()
            spread = np.ptp(self.at[members], axis=0)
            if len(members) <= most or not spread.max() > 0:
                self.boxes.append(np.sort(members))
                continue
            members = members[np.argsort(self.at[members, spread.argmax()], kind="stable")]
            waiting += [members[: len(members) // 2], members[len(members) // 2 :]]
        self.low = np.array([self.at[b].min(axis=0) for b in self.boxes])
        self.high = np.array([self.at[b].max(axis=0) for b in self.boxes])

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest centroid (the smallest cid on a tie) and the
        squared distance to it."""
        parts = [self._nearest(points[a : a + POINTS_AT_ONCE]) for a in range(0, len(points), POINTS_AT_ONCE)]
        place, distance = (np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))
        return self.cids[place], distance

    def _nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Squares are added in the order of the axes here and below, so a rounded
        # distance to a box is never above that to a centroid in it.
        to_box = np.zeros((len(points), len(self.boxes)))
        for axis in range(points.shape[1]):
            x = points[:, axis, None]
            to_box += np.maximum(np.maximum(self.low[:, axis] - x, x - self.high[:, axis]), 0) ** 2
        best, place = np.full(len(points), np.inf), np.full(len(points), len(self.cids))
        closest = to_box.argmin(axis=1)

        def compare(box: int, some: np.ndarray) -> None:
            members, squares = self.boxes[box], np.zeros((len(some), len(self.boxes[box])))
            for axis in range(points.shape[1]):
                squares += (points[some, axis, None] - self.at[members, axis]) ** 2
            first = squares.argmin(axis=1)
            d, p = squares[np.arange(len(some)), first], members[first]
            better = (d < best[some]) | ((d == best[some]) & (p < place[some]))
            best[some[better]], place[some[better]] = d[better], p[better]

        for box in range(len(self.boxes)):
            if len(some := np.flatnonzero(closest == box)):
                compare(box, some)
        for box in range(len(self.boxes)):
            if len(some := np.flatnonzero((closest != box) & (to_box[:, box] <= best))):
                compare(box, some)
        return place, best


def with_nearest(df: DataFrame, coords: Sequence[str], centroids: Sequence[tuple[int, Sequence[float]]]) -> DataFrame:
    """``df`` plus ``_d2`` (squared distance to the nearest centroid) and ``_cid``
    (its id, the smallest on a tie); both NULL for a point with a NULL or NaN
    coordinate."""
    if not centroids:
        raise ValueError("the centroid set is empty")
    boxes = df.sparkSession.sparkContext.broadcast(CentroidBoxes(centroids))

    @F.pandas_udf("_cid long, _d2 double")
    def nearest(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            points = np.column_stack([c.to_numpy(np.float64, na_value=np.nan) for c in columns])
            known = ~np.isnan(points).any(axis=1)
            cid, d2 = np.full(len(points), -1, np.int64), np.full(len(points), np.nan)
            cid[known], d2[known] = boxes.value.nearest(points[known])
            yield pd.DataFrame({"_cid": pd.Series(cid, dtype="Int64").where(known), "_d2": pd.Series(d2, dtype="Float64").where(known)})

    return df.withColumn("_near", nearest(*coords)).select(*df.columns, "_near._d2", "_near._cid")
