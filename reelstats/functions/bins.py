"""Fixed-width histogram bins centred on multiples of the width, closed on the right."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values exactly on a bin edge belong to the lower bin (right-closed bins).
_EDGE_NUDGE = 1e-8


def bin_index(x: Column, width: float) -> Column:
    return F.ceil(x / F.lit(width) - F.lit(0.5) - F.lit(_EDGE_NUDGE))


def bin_centre(index: Column, width: float) -> Column:
    return F.round(index * F.lit(width), 9)
