"""Sliding and tumbling event-time windows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, unix_micros, window

from tideline.functions.columns import column
from tideline.functions.times import floor_div, duration_to_micros

# Default window duration, slide interval and watermark delay.
WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "2 minutes"
ALLOWED_DELAY = "2 minutes"


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows ``[start, start + size)`` that start every ``slide``."""

    size: str = WINDOW_SIZE
    slide: str = WINDOW_SLIDE

    def __post_init__(self) -> None:
        if not 0 < duration_to_micros(self.slide) <= duration_to_micros(self.size):
            raise ValueError(f"the slide must be positive and at most the size: {self}")

    def of(self, time: Column | str) -> Column:
        """Return a ``window`` grouping column covering every window that contains ``time``."""
        return window(column(time), self.size, self.slide)

    def pane(self, time: Column | str) -> Column:
        """Return a ``window`` grouping column for the pane that contains ``time``.

        Panes are the largest tumbling windows that never cross a window boundary. Pre-aggregating
        by pane processes each row once instead of once per overlapping window.
        """
        pane_micros = math.gcd(
            duration_to_micros(self.size), duration_to_micros(self.slide)
        )
        return window(column(time), f"{pane_micros} microseconds")

    def holding(self, time: Column | str) -> Column:
        """Count the windows that contain ``time``."""
        return (self._started_by(time) - self._ended_by(time)).cast("int")

    def missed(self, time: Column | str, watermark: Column | str) -> Column:
        """Count the windows that contain ``time`` and end at or before ``watermark``.

        Returns 0 if the watermark is null.
        """
        closed_count = greatest(
            self._ended_by(watermark) - self._ended_by(time), lit(0)
        )
        return least(closed_count, self.holding(time)).cast("int")

    def _started_by(self, time: Column | str) -> Column:
        return floor_div(unix_micros(column(time)), duration_to_micros(self.slide))

    def _ended_by(self, time: Column | str) -> Column:
        return floor_div(
            unix_micros(column(time)) - duration_to_micros(self.size),
            duration_to_micros(self.slide),
        )
