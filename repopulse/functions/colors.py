"""Heatmap scale: cell intensity and its colour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour of an empty cell, and the three RGB stops of the heat scale
# (low, middle, high) that non-empty cells are interpolated between.
ZERO_COLOR = "rgba(247, 247, 247, 1)"
SCALE_STOPS = [(102, 187, 106), (255, 167, 38), (33, 150, 243)]


def intensity(count: Column, max_count: Column) -> Column:
    """Cell count over the largest cell; 0.0 when the largest cell is 0."""
    return F.coalesce(F.try_divide(count.cast("double"), max_count.cast("double")), F.lit(0.0))


def heat_color(count: Column, max_count: Column, stops=SCALE_STOPS) -> Column:
    """'rgba(R, G, B, 1)' of a cell on a piecewise-linear scale over ``stops``.

    With t = 2 * intensity, lo = floor(t) and hi = ceil(t), each channel is
    stop[lo] + (stop[hi] - stop[lo]) * (t - lo), rounded half up in doubles.
    A zero count has its own colour.
    """
    t = intensity(count, max_count) * (len(stops) - 1)
    lo = F.floor(t).cast("int")
    hi = F.ceil(t).cast("int")
    channels = []
    for channel in range(3):
        values = F.array(*[F.lit(float(stop[channel])) for stop in stops])
        low, high = F.get(values, lo), F.get(values, hi)
        channels.append(F.floor(low + (high - low) * (t - lo) + 0.5).cast("long"))
    rgba = F.format_string("rgba(%d, %d, %d, 1)", *channels)
    return F.when(count == 0, F.lit(ZERO_COLOR)).otherwise(rgba)
