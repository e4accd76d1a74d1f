"""Time functions that do not depend on the session time zone.

Instants are stored as Spark ``TIMESTAMP`` values. Day labels and interval
starts are computed from epoch arithmetic in UTC, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` is, and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to an instant (``TIMESTAMP``)."""
    return F.timestamp_seconds(_col(c))


def day_label(c: Column | str, tz: str = "UTC") -> Column:
    """Calendar day of an instant in zone ``tz`` (default UTC) as ``yyyy-MM-dd`` text; NULL stays NULL.

    For another zone the instant is first shifted to that zone's wall clock, so
    the result still does not depend on the session time zone.
    """
    ts = _col(c) if tz == "UTC" else F.from_utc_timestamp(_col(c), tz)
    days = F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int")).cast("string")


def coerce_timestamp(c: Column | str) -> Column:
    """Casts text or numbers to ``TIMESTAMP``; a timestamp column passes unchanged."""
    return F.to_timestamp(_col(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar day of an instant as a ``DATE``."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int"))


def interval_start(c: Column | str, seconds: int = 1800) -> Column:
    """Start of the half-open, epoch-aligned interval of ``seconds`` holding an instant."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / micros) * micros)


def parse_year(c: Column | str) -> Column:
    """A plain decimal integer label (optional minus sign) to BIGINT; anything else NULL."""
    label = _col(c)
    return F.when(label.rlike(r"^-?[0-9]+\z"), label.try_cast("bigint"))


# Form of a time label, and what completes it to the first day of its period.
PERIOD_LABELS = {
    "yearly": (r"^[0-9]{4}\z", "-01-01"),
    "monthly": (r"^[0-9]{4}-[0-9]{2}\z", "-01"),
    "daily": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", ""),
}


def period_start(label: Column | str, time_step: Column | str) -> Column:
    """First day of the year, month or day that a label names; NULL when it names none."""
    start = F.lit(None).cast("date")
    for step, (form, rest) in PERIOD_LABELS.items():
        fits = (_col(time_step) == step) & _col(label).rlike(form)
        start = F.when(fits, F.concat(_col(label), F.lit(rest)).try_cast("date")).otherwise(start)
    return start


def month_start(c: Column | str, fmt: str = "yyyy-MM") -> Column:
    """First day of the month a label names under ``fmt``; NULL when it does not fit."""
    return F.trunc(F.try_to_timestamp(_col(c), F.lit(fmt)).cast("date"), "month")
