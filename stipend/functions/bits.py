"""Bitsets that store small numbers, such as the months of a year, in a single integer."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at `position` set. `position` must be between 0 and 63."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def bitset_agg(position: Column) -> Column:
    """Aggregate positions into a bitset. Use `F.bit_count` to get its cardinality.

    Unlike a distinct count, it has fixed-size state and supports map-side aggregation like a sum.
    """
    return F.bit_or(bit_mask(position))


def has_bit(bitset: Column | str, position: Column | int) -> Column:
    """Check whether the bit at `position` is set."""
    return F.getbit(bitset, F.lit(position)) == 1
