"""Track positions corrected for GPS noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from trailscope.operators.stays import KEPT_POINT, mapped_points


def smoothed(values: np.ndarray, seconds: np.ndarray, smoothness: float) -> np.ndarray:
    """The values nearest to the recorded ones whose speed changes least.

    Minimises the squared corrections plus ``smoothness`` times the squared
    changes of speed. Each change of speed joins three neighbours, so the
    equations have five diagonals and are solved in one pass forward and one back.
    ``values`` has a row per point and any number of columns.
    """
    n = len(values)
    if n < 3:
        return values
    rate = 1 / np.diff(seconds)
    change = np.stack([rate[:-1], -rate[:-1] - rate[1:], rate[1:]])  # of speed, by the values of three neighbours
    main, near, far = np.ones(n), np.zeros(n), np.zeros(n)
    for i in range(3):
        main[i : n - 2 + i] += smoothness * change[i] ** 2
    for i in range(2):
        near[i : n - 2 + i] += smoothness * change[i] * change[i + 1]
    far[: n - 2] = smoothness * change[0] * change[2]
    # Forward: main, near and far become the factors of the matrix; back: the solution.
    main, near, far = main.tolist(), near.tolist(), far.tolist()
    origin = values[0]
    right = (values - origin).tolist()
    columns = range(values.shape[1])
    for i in range(n):
        own, share, skip = main[i], near[i], far[i]
        if i + 1 < n:
            one = share / own
            main[i + 1] -= one * share
            near[i + 1] -= one * skip
            right[i + 1] = [right[i + 1][c] - one * right[i][c] for c in columns]
        if i + 2 < n:
            two = skip / own
            main[i + 2] -= two * skip
            right[i + 2] = [right[i + 2][c] - two * right[i][c] for c in columns]
    nothing = [0.0] * len(columns)
    right += [nothing, nothing]
    for i in range(n - 1, -1, -1):
        right[i] = [(right[i][c] - near[i] * right[i + 1][c] - far[i] * right[i + 2][c]) / main[i] for c in columns]
    return np.array(right[:n]) + origin


def smoothed_tracks(track_point: DataFrame, smoothness: float = 25.0, gap_seconds: int = 360) -> DataFrame:
    """Every mapped point with its smoothed position.

    An activity is cut where time does not go forward or stands still for
    ``gap_seconds`` or more; each piece is smoothed by itself, and pieces of one
    or two points stay as recorded. A point is corrected by those before and after
    it, so an activity stays in one task.
    """

    def smooth(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values("point_id")
        seconds = (track["date_time"] - track["date_time"].iloc[0]).dt.total_seconds().to_numpy()
        places = track[["lat", "lon"]].to_numpy()
        step = np.diff(seconds)
        cuts = [0, *(np.flatnonzero(~((step > 0) & (step < gap_seconds))) + 1), len(track)]
        parts = [smoothed(places[i:j], seconds[i:j], smoothness) for i, j in zip(cuts, cuts[1:])]
        track[["lat", "lon"]] = np.concatenate(parts)
        return track

    return mapped_points(track_point).groupBy("activity_id").applyInPandas(smooth, KEPT_POINT)
