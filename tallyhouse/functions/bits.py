"""32-bit date bitmasks stored as non-negative longs, with the latest day in the highest bit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

MASK_WIDTH = 32


def _validate_mask_width(num_days: int) -> None:
    if not 0 <= num_days <= MASK_WIDTH:
        raise ValueError(f"a mask holds at most {MASK_WIDTH} days, not {num_days}")


def dates_to_bitmask(
    dates: ColumnOrName, end_date: ColumnOrName, num_days: int
) -> Column:
    """Encode the ``dates`` within the ``num_days`` days ending on ``end_date`` as a bitmask."""
    _validate_mask_width(num_days)
    highest_bit = F.lit(1 << (MASK_WIDTH - 1))

    def set_bit(mask: Column, day: Column) -> Column:
        days_ago = F.datediff(end_date, day)
        bit = F.call_function("shiftright", highest_bit, days_ago)
        return F.when(days_ago.between(0, num_days - 1), mask.bitwiseOR(bit)).otherwise(
            mask
        )

    return F.aggregate(dates, F.lit(0).cast("bigint"), set_bit)


def to_binary_string(mask: ColumnOrName) -> Column:
    """Format a bitmask as a 32-digit binary string."""
    return F.lpad(F.bin(mask), MASK_WIDTH, "0")


def count_active_days(mask: ColumnOrName, num_days: int) -> Column:
    """Count the set bits for the most recent ``num_days`` days of a bitmask."""
    _validate_mask_width(num_days)
    window_mask = ((1 << num_days) - 1) << (MASK_WIDTH - num_days)
    return F.bit_count(as_column(mask).bitwiseAND(window_mask))
