"""Reproducible pseudo-random draws from row identity, not from partitioning.

A draw ``u(p)`` for row ``seq`` is the MD5 of the text ``seed:seq:p``; its first
eight hex digits, read as an unsigned 32-bit integer and divided by 2^32, give
a uniform number in [0, 1).  The same row always gets the same draw, whatever
the partitioning, and another engine can recompute it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def uniform(seed: int, seq: Column, purpose: Column | str) -> Column:
    purpose_col = F.lit(purpose) if isinstance(purpose, str) else purpose
    text = F.concat_ws(":", F.lit(str(int(seed))), seq.cast("string"), purpose_col)
    hex8 = F.substring(F.md5(text), 1, 8)
    return F.conv(hex8, 16, 10).cast("double") / F.lit(TWO_POW_32)


def gaussian(seed: int, seq: Column, name: str, index: Column) -> Column:
    """Standard normal draw by the Box-Muller transform from purposes ``name_r_i`` and ``name_t_i``."""
    idx = index.cast("string")
    u_r = uniform(seed, seq, F.concat(F.lit(f"{name}_r_"), idx))
    u_t = uniform(seed, seq, F.concat(F.lit(f"{name}_t_"), idx))
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u_r)) * F.cos(F.lit(2 * math.pi) * u_t)
