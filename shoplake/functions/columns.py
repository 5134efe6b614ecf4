"""Scalar column expressions shared by the cleaning and metric operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.schemas import LINE_AMOUNT, MONEY_AVG, MONEY_SUM

INT_MAX = 2147483647
INT_MIN = -2147483648

# The one event time layout the landing files promise.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
_STRICT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_quantity_col(q: Column | str) -> Column:
    """Float units to int: NaN and null give 0, fractions truncate toward zero,
    values beyond the int range saturate. Never raises, with or without ANSI mode."""
    q = _col(q)
    d = q.cast("double")
    return (
        F.when(q.isNull() | F.isnan(q), F.lit(0))
        .when(d >= float(INT_MAX), F.lit(INT_MAX))
        .when(d <= float(INT_MIN), F.lit(INT_MIN))
        .otherwise(d.cast("int"))
    )


def strict_timestamp(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Parse event time text read as UTC, or null when the text is not exactly
    ``fmt`` or names an impossible date or time.

    The default layout is also checked by shape, so fractional seconds, zone
    suffixes, blanks and epoch digits never slip through a lenient parser.
    The offset is appended so the result does not depend on the session zone.
    """
    text = _col(text)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(fmt + "xxx"))
    if fmt == EVENT_TIME_FORMAT:
        return F.when(text.rlike(_STRICT_SHAPE), parsed)
    return parsed


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def clock_text(seconds: Column | str) -> Column:
    """``HH:mm:ss`` of a count of seconds since midnight or since the epoch (UTC)."""
    s = F.pmod(_col(seconds).cast("long"), F.lit(86400))
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"), ((s / 60) % 60).cast("int"), (s % 60).cast("int"))


def clock_seconds(hhmmss: Column | str) -> Column:
    """Seconds since midnight of ``HH:mm:ss`` text; null when it is not such text."""
    t = _col(hhmmss)
    return (
        F.substring(t, 1, 2).try_cast("int") * 3600
        + F.substring(t, 4, 2).try_cast("int") * 60
        + F.substring(t, 7, 2).try_cast("int")
    ).cast("long")


def event_seconds(event_date: Column | str = "event_date", event_time: Column | str = "event_time") -> Column:
    """Epoch seconds of a stored event: its date plus its time of day, in UTC."""
    return F.unix_date(_col(event_date)).cast("long") * 86400 + clock_seconds(event_time)


def line_amount(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Unit price times units, exact, as decimal(21,2)."""
    return (_col(price) * _col(quantity)).cast(LINE_AMOUNT)


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts, typed decimal(32,2); null over no rows."""
    return F.sum(amount).cast(MONEY_SUM)


def rounded_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` in double precision, rounded half up to 2 places."""
    return F.round(part.cast("double") / whole.cast("double") * F.lit(100.0), 2)


def conversion_rate(buyers: Column, viewers: Column) -> Column:
    """Buyers per 100 viewers; 0 without viewers; null buyers count as 0.

    Buyers need not have viewed, so the rate can exceed 100.
    """
    return F.when(F.coalesce(viewers, F.lit(0)) == 0, F.lit(0.0)).otherwise(
        rounded_percent(F.coalesce(buyers, F.lit(0)), viewers)
    )


def per_user_money(revenue: Column, users: Column) -> Column:
    """Revenue per active user, rounded half up to cents; null without revenue or users."""
    return F.when(revenue.isNotNull() & (users > 0), F.round(revenue / users, 2)).cast(MONEY_AVG)


def per_user_ratio(count: Column, users: Column) -> Column:
    """A count per active user as a double rounded half up to 2 places; null without users."""
    return F.when(count.isNotNull() & (users > 0), F.round(count.cast("double") / users.cast("double"), 2))
