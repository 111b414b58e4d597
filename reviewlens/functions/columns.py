"""Column expressions shared by every review analysis.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen and never ship rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(t: Column | str) -> Column:
    """Calendar date (UTC) of Unix seconds, using exact integer arithmetic.

    Floor division keeps negative times on the right day; the result does
    not depend on the session time zone.
    """
    t = _col(t)
    days = (t - F.pmod(t, F.lit(SECONDS_PER_DAY))).cast("long") / F.lit(SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("long").try_cast("int"))


def local_datetime(t: Column | str, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of Unix seconds in the named zone."""
    t = _col(t)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", t, epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def year_month(t: Column | str, tz: str = "UTC") -> Column:
    """Bucket Unix seconds into a zero-padded 'yyyyMM' month string.

    ``tz`` names the zone whose calendar defines the month; the session time
    zone never matters. Null in gives null out.
    """
    t = _col(t)
    d = utc_day(t) if tz.upper() == "UTC" else local_datetime(t, tz)
    label = F.format_string("%04d%02d", F.year(d), F.month(d))
    return F.when(d.isNotNull(), label)


def truncated_average(total: Column | str, count: Column | str) -> Column:
    """Average floored to three decimals in doubles: divide, x1000, floor, /1000.

    201/50 gives 4.019 (not 4.02) and 11/3 gives 3.666.
    """
    avg = _col(total) / _col(count)
    return (F.floor(avg * F.lit(1000)) / F.lit(1000)).cast("double")


def rounded_average(total: Column | str, count: Column | str) -> Column:
    """Average rounded half up (away from zero) to three decimals, exactly.

    Integer arithmetic avoids the double rounding of ``round(sum/count, 3)``:
    323/80 gives 4.038 and 11/3 gives 3.667.
    """
    total = _col(total).cast("long")
    count = _col(count).cast("long")
    magnitude = (F.lit(2000) * F.abs(total) + count) / (F.lit(2) * count)
    thousandths = F.floor(magnitude) * F.signum(total)
    return (thousandths / F.lit(1000)).cast("double")


def quantize(avg_total: Column | str, count: Column | str, rounding: str = "floor") -> Column:
    """Three-decimal average of ``avg_total / count`` by the chosen rounding."""
    if rounding == "floor":
        return truncated_average(avg_total, count)
    if rounding == "half_up":
        return rounded_average(avg_total, count)
    raise ValueError(f"rounding must be 'floor' or 'half_up', not {rounding!r}")


def present(c: Column | str) -> Column:
    """A text id that is neither null nor empty."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def counted_review(need_time: bool = True) -> Column:
    """Rows the analyses count: product, user and score present (and time)."""
    cond = present("product_id") & present("user_id") & F.col("score").isNotNull()
    if need_time:
        cond = cond & F.col("time").isNotNull()
    return cond


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """Parse an optional '-' followed by ASCII digits into ``type_name``.

    Anything else (spaces, decimals, exponents, empty text) or a value out of
    range gives null; leading zeros are allowed ('05' is 5).
    """
    text = _col(text)
    well_formed = text.rlike(r"\A-?[0-9]+\z")
    return F.when(well_formed, text.try_cast(type_name))


def field(parts: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, or null when the line is short."""
    return F.get(_col(parts), i)


def literal_pattern(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def format_list(c: Column | str) -> Column:
    """Render an array of strings as '[a, b, c]'."""
    return F.concat(F.lit("["), F.array_join(_col(c), ", "), F.lit("]"))


def format_number(c: Column | str) -> Column:
    """Unpadded decimal text of a double: 5.0, 4.019, 3.666."""
    return _col(c).cast("string")
