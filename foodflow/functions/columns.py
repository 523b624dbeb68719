"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from foodflow.schemas import COMPLETED


def is_completed(status: str | Column = "status") -> Column:
    """True only for the exact status 'Completed'; null status gives false."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == F.lit(COMPLETED), F.lit(False))


def completed_only(status: str = "status") -> Column:
    """Filter for status exactly 'Completed', written so Parquet can push it into the scan."""
    return F.col(status) == F.lit(COMPLETED)


def is_other_status(status: str | Column = "status") -> Column:
    """True for a non-null status other than 'Completed' (case and spaces matter)."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s != F.lit(COMPLETED), F.lit(False))


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as BIGINT (0 on no rows)."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def expiry_midnight(expiry_date: str | Column = "expiry_date") -> Column:
    """Start of the expiry day as a time-zone-free timestamp."""
    d = F.col(expiry_date) if isinstance(expiry_date, str) else expiry_date
    return d.cast("timestamp_ntz")


def is_late(timestamp: str | Column = "timestamp", expiry_date: str | Column = "expiry_date") -> Column:
    """A claim is late when made after midnight at the start of the expiry day.

    Null when either value is missing, so callers decide how nulls count.
    """
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return ts > expiry_midnight(expiry_date)


def minutes_after_midnight(
    timestamp: str | Column = "timestamp", expiry_date: str | Column = "expiry_date"
) -> Column:
    """Whole minutes from the start of the expiry day to the claim time."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    d = F.col(expiry_date) if isinstance(expiry_date, str) else expiry_date
    days = F.unix_date(F.to_date(ts)).cast("long") - F.unix_date(d).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def weekday_name_padded(d: str | Column) -> Column:
    """English weekday name blank-padded to nine characters ('Monday   ')."""
    c = F.col(d) if isinstance(d, str) else d
    return F.rpad(F.date_format(c, "EEEE"), 9, " ")


def percent_rounded(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole rounded to ``digits`` places, halves away from zero.

    Both inputs are non-negative counts. The rounding is done in exact integer
    arithmetic: q = floor((200 * 10^digits * part + whole) / (2 * whole)) is the
    rounded value times 10^digits, so no intermediate rounding can create a
    false half. Null when ``whole`` is 0 or null.
    """
    scale = 10**digits
    num = part.cast("long") * F.lit(200 * scale) + whole.cast("long")
    den = whole.cast("long") * F.lit(2)
    # num - pmod(num, den) is an exact multiple of den; the double quotient is
    # within rounding error of that integer, so round() recovers it exactly.
    q = F.round((num - F.pmod(num, den)) / den)
    return F.when(whole > 0, q / F.lit(float(scale))).cast("double")


def trim_unicode(c: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normalise_text(c: Column) -> Column:
    """Trimmed and lower-cased text, for matching spelling variants."""
    return F.lower(trim_unicode(c))


_DAY_MICROS = 86_400_000_000


def ntz_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a time-zone-free timestamp's wall-clock time.

    Built from the date and time fields, which Spark reads without any zone,
    so the session zone's daylight-saving rules never shift the result.
    """
    day = F.unix_date(F.to_date(c)).cast("long")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    fraction = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return day * F.lit(_DAY_MICROS) + seconds.cast("long") * 1_000_000 + fraction


def micros_to_ntz(m: Column) -> Column:
    """Inverse of :func:`ntz_micros`."""
    day = F.floor(m / F.lit(_DAY_MICROS)).cast("int")
    rest = m - day.cast("long") * F.lit(_DAY_MICROS)
    d = F.date_from_unix_date(day)
    secs = ((rest % 60_000_000).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(18,0)")).cast("decimal(16,6)")
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), (rest / 3_600_000_000).cast("int"),
        ((rest % 3_600_000_000) / 60_000_000).cast("int"), secs
    )
