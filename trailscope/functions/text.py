"""Text helpers for the raw files, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space removed from raw lines: space, tab, LF, CR, vertical tab
# and form feed (the ASCII white space of a plain string strip).
WS_CHARS = " \t\n\r\x0b\x0c"
# White space removed from lines of the labelled-id list: space, tab, CR, LF.
ID_WS_CHARS = " \t\r\n"


def strip_ws(c, chars: str = WS_CHARS) -> Column:
    """Remove leading and trailing ``chars`` from a string."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(chars))


def split_lines(c) -> Column:
    """Split a whole file into lines at LF or CR LF (the line ending is dropped)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, "\\r?\\n")
