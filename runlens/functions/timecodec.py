"""Column expressions for the scheduler's packed fields and its time rules.

The scheduler logs dates as ``yyyyMMdd`` integers, times as ``HHmmss`` integers
without leading zeros (``7`` is 00:00:07) and durations as ``H...Hmmss``
integers (``253000`` is 25 h 30 min, not 253,000 seconds). Everything here is a
native Spark expression, so it stays inside whole-stage code generation.

All timestamps are wall-clock ``TIMESTAMP_NTZ`` values. The helpers avoid
``date_trunc``, ``unix_timestamp`` and ``timestampdiff``, whose results depend on
the session time zone for zone-less input; they count or rebuild seconds from
the calendar fields instead, which no time zone setting can shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str



def _epoch_date() -> Column:
    return F.lit("1970-01-01").cast("date")


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def idiv(x: ColumnOrName, n: int | Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), as a bigint."""
    return F.call_function("div", _c(x), n if isinstance(n, Column) else F.lit(n))


def packed_duration_seconds(run_duration: ColumnOrName) -> Column:
    """Seconds of a packed ``H...Hmmss`` duration; ``253000`` gives 91,800."""
    d = _c(run_duration).cast("bigint")
    return idiv(d, 10000) * 3600 + idiv(d % 10000, 100) * 60 + d % 100


def packed_start(run_date: ColumnOrName, run_time: ColumnOrName, *, strict: bool = True) -> Column:
    """Wall-clock start from a ``yyyyMMdd`` date and an ``HHmmss`` time.

    With ``strict`` an impossible date or time raises under ANSI mode, as a
    corrupt log should; otherwise it gives NULL, which validation relies on.
    """
    d, t = _c(run_date), _c(run_time)
    build = F.make_timestamp_ntz if strict else F.try_make_timestamp_ntz
    return build(
        idiv(d, 10000).cast("int"),
        (idiv(d, 100) % 100).cast("int"),
        (d % 100).cast("int"),
        idiv(t, 10000).cast("int"),
        (idiv(t, 100) % 100).cast("int"),
        (t % 100).cast("int"),
    )


def add_seconds(ts: ColumnOrName, seconds: ColumnOrName) -> Column:
    """``ts`` plus a whole number of seconds; NULL if either is NULL."""
    return F.timestamp_add("SECOND", _c(seconds), _c(ts))


def epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to ``ts``, fractions dropped.

    Built from the calendar fields, so it is the same under any session zone.
    Subtracting two of these counts the second boundaries between two times,
    which is how elapsed time is measured (00.9 to 01.1 is one second).
    """
    t = _c(ts)
    days = F.datediff(t.cast("date"), _epoch_date()).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """The wall-clock timestamp ``seconds`` after 1970-01-01 00:00:00."""
    return add_seconds(_epoch_ntz(), seconds)


def second_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of second boundaries from ``start`` to ``end``, as a bigint.

    Both ends are truncated to the second and then subtracted, so 00.9 to
    01.1 counts 1 although only 0.2 s passed.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def round_to_minute(ts: ColumnOrName) -> Column:
    """Round to the nearest minute, 30 seconds going up; drops fractions first.

    23:59:30 becomes 00:00 of the next day, so a refresh taken then belongs
    to the next day for retention.
    """
    secs = epoch_seconds(ts) + 30
    return from_epoch_seconds(secs - secs % 60)


def time_bucket(ts: ColumnOrName, width_seconds: int | Column) -> Column:
    """Index of the ``width_seconds``-wide slot of time that holds ``ts``.

    The width may be a column, so each key can use its own.
    """
    return idiv(epoch_seconds(ts), width_seconds)
