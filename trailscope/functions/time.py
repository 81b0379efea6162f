"""Time arithmetic on wall-clock (TIMESTAMP_NTZ) values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, possibly negative.

    Subtracting two TIMESTAMP_NTZ values gives a day-time interval that does
    not depend on the session time zone, so daylight-saving jumps never enter.
    ``timestamp_diff`` would go through the session zone instead.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (e - s).cast("long")
