"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------- dates


def day_number(col: Column | str) -> Column:
    """Days since 1970-01-01 as an integer, for ordering and arithmetic on dates."""
    return F.unix_date(F.col(col) if isinstance(col, str) else col)


def from_day_number(col: Column | str) -> Column:
    return F.date_from_unix_date(F.col(col) if isinstance(col, str) else col)


def date_lit(value: dt.date) -> Column:
    return F.lit(value).cast("date")


# ---------------------------------------------------------------- bit masks

HIGHEST_BIT = 62

def bit_value(index: Column | str) -> Column:
    """2^index as BIGINT; fails for an index past HIGHEST_BIT, which would wrap around."""
    idx = F.col(index) if isinstance(index, str) else index
    value = F.call_function("shiftleft", F.lit(1).cast("bigint"), idx.cast("int"))
    too_high = F.concat(F.lit(f"a bit mask holds positions 0 to {HIGHEST_BIT}, not "), idx.cast("string"))
    return F.when(idx > HIGHEST_BIT, F.raise_error(too_high)).otherwise(value)


def has_bit(mask: Column | str, index: Column | int) -> Column:
    m = F.col(mask) if isinstance(mask, str) else mask
    i = F.lit(index) if isinstance(index, int) else index
    return F.call_function("getbit", m.cast("bigint"), i.cast("int")) == 1


def bit_positions(mask: Column | str, highest: int = HIGHEST_BIT) -> Column:
    """Array of the set bit positions of a BIGINT mask, ascending."""
    m = F.col(mask) if isinstance(mask, str) else mask
    return F.filter(F.sequence(F.lit(0), F.lit(highest)), lambda i: has_bit(m, i))


# ---------------------------------------------------------------- text


def clean_label(name: Column | str, prefix: str = "XS_") -> Column:
    """Readable cohort name from a raw label.

    Removes the first occurrence of the study prefix, turns every '&' into '(',
    only the first '%' into ')', and every '_' into a blank.
    """
    s = F.col(name) if isinstance(name, str) else name
    quoted = "\\Q" + prefix + "\\E"
    s = F.regexp_replace(s, F.lit("(?s)^(.*?)" + quoted), F.lit("$1"))
    s = F.regexp_replace(s, F.lit("&"), F.lit("("))
    s = F.regexp_replace(s, F.lit("(?s)^([^%]*)%"), F.lit("$1)"))
    return F.regexp_replace(s, F.lit("_"), F.lit(" "))


def plain_decimal(x: Column | str, scale: int = 10) -> Column:
    """Shortest plain decimal text of a number (no exponent, no trailing zeros).

    The value is rounded half-up to ``scale`` decimals first, which removes
    binary floating point noise such as 1.2300000000000002.
    """
    v = F.col(x) if isinstance(x, str) else x
    s = F.round(v.cast("decimal(38,18)"), scale).cast(f"decimal(38,{scale})").cast("string")
    s = F.regexp_replace(s, F.lit("0+$"), F.lit(""))
    s = F.regexp_replace(s, F.lit("\\.$"), F.lit(""))
    return F.when(s == "-0", F.lit("0")).otherwise(s)


def text_or_na(x: Column) -> Column:
    return F.coalesce(plain_decimal(x), F.lit("NA"))
