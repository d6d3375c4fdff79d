"""Retention bands: left-open, right-closed intervals of time elapsed since an anchor timestamp.

band  age in hours  flag     mask bit
  -1  below 0
   0  [0, 24]
   1  (24, 48]      ret_24h  4
   2  (48, 72]      ret_48h  2
   3  over 72       ret_72h  1
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, lit, when

from comeback.functions.times import DAY_SECONDS
from comeback.schema import FLAGS

MASK_BITS = dict(zip(FLAGS, (4, 2, 1)))
# Exclusive lower bound of each flag's band, as an age in seconds.
BAND_START_SECONDS = {
    flag: days * DAY_SECONDS for days, flag in enumerate(FLAGS, start=1)
}


def day_band(age: Column) -> Column:
    """Return the day index n such that `age` falls in (24n, 24n + 24] hours."""
    return (ceil(age / DAY_SECONDS) - 1).cast("int")


def band(age: Column) -> Column:
    """Return the retention band for an age in seconds, or null if the age is null."""
    return (
        when(age > BAND_START_SECONDS["ret_72h"], 3)
        .when(age > BAND_START_SECONDS["ret_48h"], 2)
        .when(age > BAND_START_SECONDS["ret_24h"], 1)
        .when(age >= 0, 0)
        .when(age < 0, -1)
    )


def band_bit(age: Column) -> Column:
    """Return the mask bit for an age's band, or 0 if the band has no flag or the age is null."""
    bit = lit(0)
    for flag in FLAGS:
        bit = when(age > BAND_START_SECONDS[flag], MASK_BITS[flag]).otherwise(bit)
    return bit


def in_first_day(age: Column) -> Column:
    """Return whether an age falls in band 0."""
    return age.between(0, DAY_SECONDS)


def band_starts(anchor: Column) -> dict[str, Column]:
    """Return each band's exclusive start time as `after_24h`, `after_48h` and `after_72h`."""
    return {
        flag.replace("ret", "after"): anchor + age
        for flag, age in BAND_START_SECONDS.items()
    }


def identifier_field_index(mask: Column) -> dict[str, Column]:
    """Decode a bitmask into the three retention flag columns, keyed by flag name."""
    return {
        flag: (mask.bitwiseAND(bit) != 0).cast("int") for flag, bit in MASK_BITS.items()
    }


def distinct_identifiers() -> Column:
    """Encode a row's three retention flag columns as a bitmask."""
    return reduce(add, (col(flag) * bit for flag, bit in MASK_BITS.items()))
