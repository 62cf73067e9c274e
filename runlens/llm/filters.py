"""A filter of fixed size that tells whether a 64-bit key may be in a set, for use inside tasks.

The filter has one bit for each value of a key's low :data:`BITS` bits, so it
takes 4 MB however large the set is. A key outside the set may pass; what passes is
settled by a later join or grouping on the real values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 25
MASK = (1 << BITS) - 1


def bit_map(keys: DataFrame) -> bytes:
    """The filter of the ``key`` column, collected as at most ``2**BITS / 64`` rows."""
    bit = F.col("key").bitwiseAND(F.lit(MASK))
    part = F.shiftright(bit, 6).alias("part")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    rows = keys.select(part, one.alias("one")).groupBy("part").agg(F.bit_or("one").alias("bits")).toArrow()
    found = np.zeros((MASK + 1) // 64, "<i8")
    found[rows.column("part").to_numpy()] = rows.column("bits").to_numpy()
    return found.tobytes()


def may_hold(bits: bytes, keys: np.ndarray) -> np.ndarray:
    """Whether each of these 64-bit keys may be in the filter's set."""
    bit = keys.astype(np.int64) & MASK
    return np.frombuffer(bits, np.uint8)[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 != 0
