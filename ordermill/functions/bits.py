"""Expressions for small sets stored as 64-bit bitmasks."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with a single bit set, indexed by the lowest six bits of ``position``."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.bitwiseAND(63))
