"""Positions along a space-filling curve."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def along_curve(x: Column, y: Column) -> Column:
    """Number of a position in degrees along a Z-order curve: the bits of x and y in turn.

    Positions close on the curve are close on the ground. A step is about 600 m at most.
    Positions beyond the earth count as its edge; null without one.
    """
    def spread(place: Column) -> Column:
        bits = F.when(place < 0, 0).when(place > 65535, 65535).otherwise(F.floor(place)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return bits

    return spread((x / 360 + 0.5) * 65536).bitwiseOR(F.shiftleft(spread((y / 180 + 0.5) * 65536), 1))
