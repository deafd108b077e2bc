"""Column helpers.

All of them build JVM-side expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Weekday names used in forecast labels, Monday first (the service reports
# in Ukrainian): Monday, Tuesday, Wednesday, Thursday, Friday, Saturday,
# Sunday.
WEEKDAY_NAMES_UK = ["Понеділок", "Вівторок", "Середа", "Четвер", "П'ятниця", "Субота", "Неділя"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone.

    Local midnight east of UTC is the previous UTC day.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight_micros(d: str | Column) -> Column:
    """Microseconds since the epoch of 00:00 UTC on date ``d``."""
    return F.unix_date(col(d)).cast("long") * MICROS_PER_DAY


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark otherwise orders NaN above every number."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and for +/- infinity."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is 0 or either side is NULL (never an error)."""
    return F.try_divide(col(a), col(b))


def rolling(fn, c: str | Column, n: int, w: WindowSpec) -> Column:
    """``fn(c)`` over the current row and the n-1 before it.

    NULL unless all n values are present: a short frame at the start of a
    series, or a NULL inside the frame, gives NULL.
    """
    c = col(c)
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, fn(c).over(frame))


def mean_of_means(mean: str, n: int, times: int, w: WindowSpec) -> Column:
    """Mean over ``times * n`` rows, from the column ``mean`` that holds the mean over ``n`` rows.

    Adds up ``times`` values for each row instead of the whole frame, and
    unlike a difference of running sums it depends on the frame's rows only.
    """
    return sum((F.lag(mean, n * k).over(w) for k in range(1, times)), F.col(mean)) / times


def series_window(key: str = "ticker", order: str = "trade_date") -> WindowSpec:
    return Window.partitionBy(key).orderBy(order)


def add_business_days(d: str | Column, n: int) -> Column:
    """Date plus n >= 1 weekdays; Saturdays and Sundays are skipped, holidays are not.

    With k the weekday (Monday 0), the calendar offset is
    n + 2 * ((min(k, 4) + n) div 5) - max(k - 4, 0): every crossed weekend
    adds two days, and a start on a weekend first steps back to Friday.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    d = col(d)
    k = F.weekday(d)
    offset = F.lit(n) + 2 * F.floor((F.least(k, F.lit(4)) + n) / 5) - F.greatest(k - 4, F.lit(0))
    return F.date_add(d, offset.cast("int"))


def round_half_away(c: str | Column, places: int) -> Column:
    """Round halves away from zero, on the decimal value as written.

    Spark's ``round`` on a double already rounds HALF_UP on the decimal
    representation, which is "away from zero" for negatives too.
    """
    return F.round(col(c), places)


def iso_date(d: str | Column) -> Column:
    return F.date_format(col(d), "yyyy-MM-dd")


def day_label(d: str | Column, names: list[str] = WEEKDAY_NAMES_UK) -> Column:
    """Weekday name, a space, and ``(dd.MM)``, e.g. ``Понеділок (11.03)``."""
    d = col(d)
    name = F.element_at(F.array(*[F.lit(x) for x in names]), F.weekday(d) + 1)
    return F.concat(name, F.lit(" ("), F.date_format(d, "dd.MM"), F.lit(")"))


def trend(current: str | Column, predicted: str | Column) -> Column:
    """'up' when the forecast exceeds the current price, else 'down' (flat is down)."""
    return F.when(col(predicted) > col(current), F.lit("up")).otherwise(F.lit("down"))


def direction_correct(current: str | Column, predicted: str | Column, actual: str | Column) -> Column:
    """1 when the signs of the realised and the forecast move agree; flat matches only flat.

    A NULL forecast counts as flat.
    """
    cur = col(current)
    pred = F.coalesce(col(predicted), cur)
    return (F.signum(col(actual) - cur) == F.signum(pred - cur)).cast("int")


def instant(value) -> Column:
    """A timestamp literal for an instant, independent of the session time zone.

    Strings are ISO-8601; a value without an offset is taken as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value) -> Column:
    """A date literal from a date, ISO string or Column."""
    if isinstance(value, Column):
        return value
    return F.lit(str(value)).cast("date")
