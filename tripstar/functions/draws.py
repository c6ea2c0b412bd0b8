"""Reproducible uniform draws.

A draw is a pure function of (seed, tag, row key): equal rows get equal
values in every run, on any partitioning, and a recomputed task after a lost
executor produces the same numbers. The 64-bit xxHash of the three inputs is
cut to its top 53 bits and scaled into [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_TO_53 = float(1 << 53)


def row_key(*cols) -> Column:
    """A 64-bit digest of whole rows, equal for equal rows (NULLs included)."""
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform(seed: int, tag, key: Column) -> Column:
    """A draw in [0, 1) for one (seed, tag) and row key."""
    tag_col = tag if isinstance(tag, Column) else F.lit(str(tag))
    h = F.xxhash64(F.lit(int(seed)), tag_col, key)
    return F.shiftrightunsigned(h, 11).cast("double") / _TWO_TO_53
