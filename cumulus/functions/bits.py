"""Packing activity dates into 32-bit masks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_BITS = 32


def _one_shifted(n: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), n)


def window_mask(
    dates: Column,
    as_of: dt.date | Column,
    window_days: int = 31,
    layout: str = "inclusive",
) -> Column:
    """Fold an ``array<date>`` into a bigint mask of the window ending ``as_of``.

    A day ``k`` days before ``as_of`` (``0 <= k < window_days``) sets bit
    ``31 - k`` in the ``inclusive`` layout, so the newest day is the most
    significant of 32 bits and the value lies in ``[0, 2**32)``.  The
    ``legacy`` layout uses bit ``32 - k`` and keeps only the low 32 bits, so the
    ``as_of`` day itself is lost.  Days outside the window add nothing, and a
    repeated day counts once.
    """
    if window_days > MASK_BITS - (0 if layout == "inclusive" else 1):
        raise ValueError("window does not fit in 32 bits")
    top = {"inclusive": MASK_BITS - 1, "legacy": MASK_BITS}[layout]
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    offsets = F.filter(
        F.transform(F.coalesce(dates, F.array().cast("array<date>")),
                    lambda d: F.datediff(ref, d)),
        lambda k: (k >= 0) & (k < window_days),
    )
    mask = F.aggregate(
        offsets,
        F.lit(0).cast("bigint"),
        lambda acc, k: acc.bitwiseOR(_one_shifted(F.lit(top) - k)),
    )
    return mask.bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint"))


def day_bit(day: Column, as_of: dt.date | Column, window_days: int = 31) -> Column:
    """The inclusive-layout bit of one active day, 0 outside the window."""
    ref = F.lit(as_of) if isinstance(as_of, dt.date) else as_of
    k = F.datediff(ref, day)
    return F.when((k >= 0) & (k < window_days), _one_shifted(F.lit(MASK_BITS - 1) - k)).otherwise(
        F.lit(0).cast("bigint")
    )


def mask_bits(mask: Column) -> Column:
    """The mask as exactly 32 binary digits, most significant first."""
    return F.lpad(F.bin(mask.bitwiseAND(F.lit(0xFFFFFFFF).cast("bigint"))), MASK_BITS, "0")


def any_bit(mask: Column) -> Column:
    return F.bit_count(mask) > 0
